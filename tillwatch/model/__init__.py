"""Model training on the offline table: train/test split, class weights, boosted trees and feature importance."""
