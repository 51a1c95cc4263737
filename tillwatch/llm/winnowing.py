"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), as Spark expressions.

Each k-gram of words gets a rolling hash, and the minimum of each window of `window` hashes is selected, taking the
rightmost on ties. Two texts that share `k + window - 1` consecutive words are guaranteed to share a selected hash,
and its position locates the match. All computation is row-local, with no shuffle and no Python UDF.

A mark packs a selected hash into one long: the hash in the upper 34 bits, and the inverted word position in the rest.
The minimum mark of a window is therefore the rightmost occurrence of its minimum hash.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import let

GRAM_WORDS = 5
WINDOW = 8

# Matches a word in an alphabetic script, or a single symbol or character of a script written without spaces.
WORD_PATTERN = r"[0-9a-z\u00C0-\u1FFF]+|[^\u0000-\u206F]"
POSITION_BITS = 30
ROTATION = 7

_POSITION_MASK = (1 << POSITION_BITS) - 1


def _sliding_reduce(
    values: Column, length: int, combine: Callable[[Column, Column, int], Column]
) -> Column:
    """Reduce each sliding window of `length` values with `combine`, in a logarithmic number of passes.

    `combine(a, b, n)` merges the result `a` for one range with the result `b` for the next `n` values.
    """
    if length == 1:
        return values

    def merge_adjacent(heads: Column, head_length: int, tails: Column) -> Column:
        n_windows = F.size(values) - (length - 1)
        return F.zip_with(
            F.slice(heads, 1, n_windows),
            F.slice(tails, head_length + 1, n_windows),
            lambda head, tail: combine(head, tail, length - head_length),
        )

    if length % 2:
        return merge_adjacent(
            _sliding_reduce(values, length - 1, combine), length - 1, values
        )
    return let(
        _sliding_reduce(values, length // 2, combine),
        lambda halves: merge_adjacent(halves, length // 2, halves),
    )


def _roll_hash(head: Column, tail: Column, n_words: int) -> Column:
    """Extend the cyclic polynomial hash `head` by `n_words` words whose combined hash is `tail`."""
    bits = ROTATION * n_words % 64
    return (
        F.shiftleft(head, bits)
        .bitwiseOR(F.shiftrightunsigned(head, 64 - bits))
        .bitwiseXOR(tail)
    )


def _pad_array(values: Column, length: int, fill_value: int) -> Column:
    padding = F.array_repeat(F.lit(fill_value).cast("long"), length - F.size(values))
    return F.when(F.size(values) >= length, values).otherwise(F.concat(values, padding))


def winnow(text: Column, k: int = GRAM_WORDS, window: int = WINDOW) -> Column:
    """Return the fingerprint marks of the full text in position order, ignoring case, punctuation and whitespace.

    A text with fewer than `k` words has a single mark covering all of them. A null text or one without words has none.
    """
    if k < 1 or window < 1:
        raise ValueError("k and window must be positive")

    def compute_marks(word_hashes: Column) -> Column:
        gram_hashes = let(
            _pad_array(word_hashes, k, 0),
            lambda hashes: _sliding_reduce(hashes, k, _roll_hash),
        )
        marks = F.transform(
            gram_hashes,
            lambda gram, position: gram.bitwiseOR(F.lit(_POSITION_MASK).cast("long"))
            - position,
        )
        return F.when(F.size(word_hashes) == 0, word_hashes).otherwise(
            let(marks, select_window_minima)
        )

    def select_window_minima(marks: Column) -> Column:
        minima = _sliding_reduce(marks, window, lambda a, b, _: F.least(a, b))
        return F.when(F.size(marks) <= window, F.array(F.array_min(marks))).otherwise(
            F.array_distinct(minima)
        )

    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
    )
    return let(F.transform(words, lambda word: F.xxhash64(word)), compute_marks)


def mark_hash(mark: Column) -> Column:
    """Extract the k-gram hash from a mark."""
    return F.shiftrightunsigned(mark, POSITION_BITS)


def mark_position(mark: Column) -> Column:
    """Extract the zero-based position of a mark's first word."""
    return F.bitwise_not(mark).bitwiseAND(_POSITION_MASK)


def format_marks(marks: Column) -> Column:
    """Format marks as space-separated `HASH@position` entries."""
    return F.array_join(
        F.transform(
            marks, lambda m: F.concat_ws("@", F.hex(mark_hash(m)), mark_position(m))
        ),
        " ",
    )


def jaccard_similarity(marks: Column, other_marks: Column) -> Column:
    """Compute the Jaccard similarity of two fingerprints' hashes. Return 1.0 if both are empty."""

    def jaccard(pair: Column) -> Column:
        intersection = F.array_intersect(pair[0], pair[1])
        union = F.array_union(pair[0], pair[1])
        return F.coalesce(F.try_divide(F.size(intersection), F.size(union)), F.lit(1.0))

    return let(
        F.array(F.transform(marks, mark_hash), F.transform(other_marks, mark_hash)),
        jaccard,
    )


def fingerprints(
    docs: DataFrame, k: int = GRAM_WORDS, window: int = WINDOW
) -> DataFrame:
    """Return (doc_id, position, hash) for each mark of each row of `docs` (doc_id, text), with `hash` as the join key.

    Null ids are preserved, duplicate rows produce duplicate marks, other columns are ignored, and empty input returns
    no rows.
    """
    mark = F.col("mark")
    return docs.select(
        "doc_id", F.explode(winnow(F.col("text"), k, window)).alias("mark")
    ).select(
        "doc_id", mark_position(mark).alias("position"), mark_hash(mark).alias("hash")
    )
