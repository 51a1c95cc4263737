"""The twenty point-in-time features, their underlying state, and diagnostics for both."""
