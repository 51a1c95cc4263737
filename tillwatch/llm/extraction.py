"""Extract the main text of web pages by removing boilerplate shared across pages of the same host.

The token streams of a host's distinct pages are concatenated and indexed with a suffix array. Suffixes sharing their
first `MIN_TOKENS` tokens are then adjacent, which gives the page count of every substring of that length. Blocks
covered by substrings found on three or more pages are dropped as template, regardless of host size; unique text is kept.

Large hosts are partitioned into groups. A substring on `t` pages across `g` groups occurs on at least `t / g` pages in
one group, so the per-group suffix arrays have no false negatives. Their candidates are then counted over all pages of
the host (Savasere, Omiecinski and Navathe, 1995). This finds the host's common substrings. Rarer ones, such as a section
footer, may occur on just one page per group, so they are counted by (host, substring) and joined back to their pages.
The result does not depend on how a host is partitioned.

Repeated text may also be a republished article. It is treated as one if it exceeds the page's unique text by a factor
that increases with the number of pages containing it. This check is independent of host size.

Markup resolves the cases that repetition cannot. Comments and ads may be unique, so blocks marked up as boilerplate are
also dropped. Articles may quote each other, so blocks in an `<article>` are dropped only if they occur on most pages and
make up at most half of the article.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    CHUNK_BYTES,
    GOLDEN_RATIO_64,
    changes,
    concat_text_bytes,
    chunk_by_size,
    prefix_sums,
    hash_spans,
    tokenize,
)
from tillwatch.llm.corpus import (
    broadcast_if_small,
    map_texts,
    salted_left_join,
    stored,
    materialize_with_cleanup,
)
from tillwatch.llm.html_blocks import CONTENT, MAIN, UNDECLARED, read_blocks
from tillwatch.llm.suffixes import suffix_array
from tillwatch.llm.urls import extract_host
from tillwatch.operators.joins import MAX_BROADCAST_ROWS, semi_join, skew_safe_left_join
from tillwatch.runtime import materialize

MIN_TOKENS = 6
GROUP_BYTES = 2 << 20
# Smaller groups would produce too many false-positive candidates.
MIN_GROUP_PAGES = 16

# Text with no declared role is template if it occurs on this many pages, or on both pages of a two-page host.
_TEMPLATE_PAGES = 3
# Template on this fraction of pages counts as common and fits in one list per host. Does not affect the result.
_COMMON_SHARE = 0.1
# Minimum page fraction and page count for text inside an article element to count as template.
_CONTENT_SHARE, _CONTENT_PAGES = 0.6, 8
# Minimum word count for repeated text to qualify as an article.
_ARTICLE_WORDS = 20
# A republished article needs its page's unique word count times the number of page pairs sharing it. Caps that factor.
_MAX_ARTICLE_FACTOR = 16
# Quoting and editing can make page counts differ by nearly this factor between blocks of a republished article.
_QUOTED_FACTOR = 2
# Minimum fraction of a block's tokens that repeated substrings must cover.
_COVERED_SHARE = 0.8
# Groups are sorted in multiple passes to limit how much text is held in shuffle files at once.
_WAVES = 4

_HELD_LAYOUT = "host long, digest long, held array<long>"
_KINDS = bytes(byte != ord(" ") for byte in range(256))
_PAGE = pa.struct(
    {"blocks": pa.list_(pa.string()), "roles": pa.list_(pa.int8()), "size": pa.int64()}
)
_PAGE_LAYOUT = "struct<blocks:array<string>, roles:array<tinyint>, size:long>"


class _TokenStream:
    """Concatenated token hashes for a batch of pages, with the hash of the substring starting at each token."""

    def __init__(self, pages: pa.ListArray):
        data, offsets = concat_text_bytes(pages.flatten())
        starts, stops, self.block_bounds = tokenize(data, offsets, _KINDS)
        self.tokens = hash_spans(data, starts, stops)
        self.page_bounds = self.block_bounds[_list_offsets(pages)]
        self.pages = np.repeat(np.arange(len(pages)), np.diff(self.page_bounds))
        self.within_page = (
            np.arange(len(starts)) + MIN_TOKENS <= self.page_bounds[self.pages + 1]
        )
        padded = np.append(self.tokens, np.zeros(MIN_TOKENS, np.uint64))
        hashes = np.zeros_like(self.tokens)
        for shift in range(MIN_TOKENS):
            hashes = hashes * GOLDEN_RATIO_64 + padded[shift : shift + len(starts)]
        self.substrings = hashes.view(np.int64)

    def among(self, substring_lists: pa.ListArray) -> np.ndarray:
        """Return whether the substring starting at each token is in its page's sorted list."""
        values = substring_lists.flatten().to_numpy()
        is_match = np.zeros(len(self.tokens), bool)
        for (start, stop), (low, high) in zip(
            pairwise(self.page_bounds),
            pairwise(_list_offsets(substring_lists)),
            strict=True,
        ):
            if high > low:
                page_substrings = self.substrings[start:stop]
                lookup = values[low:high]
                is_match[start:stop] = (
                    lookup.take(lookup.searchsorted(page_substrings), mode="clip")
                    == page_substrings
                )
        return is_match & self.within_page

    def blocks_covered_by(self, substring_lists: pa.ListArray) -> np.ndarray:
        """Return whether the listed substrings cover at least `_COVERED_SHARE` of each block's tokens."""
        cum_matches = prefix_sums(self.among(substring_lists))
        covered = cum_matches[1:] > cum_matches.take(
            np.arange(1, len(cum_matches)) - MIN_TOKENS, mode="clip"
        )
        return np.diff(
            prefix_sums(covered)[self.block_bounds]
        ) >= _COVERED_SHARE * np.diff(self.block_bounds)

    def touching(self, blocks: np.ndarray) -> np.ndarray:
        """Return whether the substring starting at each token overlaps a block selected by the `blocks` mask."""
        cum_selected = prefix_sums(np.repeat(blocks, np.diff(self.block_bounds)))
        return (
            cum_selected.take(np.arange(len(self.tokens)) + MIN_TOKENS, mode="clip")
            > cum_selected[:-1]
        ) & self.within_page

    def pages_with(
        self, substring_lists: pa.ListArray, counts: pa.ListArray
    ) -> np.ndarray:
        """Return the page count of the substring at each token, or 0 if it is not in its page's sorted list."""
        n_pages = np.zeros(len(self.tokens), np.int64)
        for page in np.flatnonzero(np.diff(_list_offsets(substring_lists))):
            span = slice(*self.page_bounds[page : page + 2])
            lookup = substring_lists[page].values.to_numpy()
            indices = np.minimum(
                lookup.searchsorted(self.substrings[span]), len(lookup) - 1
            )
            n_pages[span] = counts[page].values.to_numpy()[indices] * (
                lookup[indices] == self.substrings[span]
            )
        return n_pages * self.within_page

    def block_sharing(self, page_counts: np.ndarray) -> np.ndarray:
        """Return, per block, the largest `n` such that substrings on at least `n` pages cover `_COVERED_SHARE` of it."""
        max_counts = page_counts.copy()
        for shift in range(1, MIN_TOKENS):
            np.maximum(max_counts[shift:], page_counts[:-shift], out=max_counts[shift:])
        sizes = np.diff(self.block_bounds)
        order = np.lexsort((-max_counts, np.repeat(np.arange(len(sizes)), sizes)))
        return max_counts[
            order[
                self.block_bounds[:-1] + np.ceil(_COVERED_SHARE * sizes).astype(int) - 1
            ]
        ]


def _list_offsets(lists: pa.ListArray) -> np.ndarray:
    return prefix_sums(lists.value_lengths().fill_null(0).to_numpy())


def _filter_list_values(
    values: pa.Array, mask: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        prefix_sums(mask)[offsets].astype(np.int32), values.filter(mask)
    )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[chunk]
            for chunk in chunk_by_size(batch["size"].to_numpy(), CHUNK_BYTES)
        )


def _parse_pages(markup: pa.Array) -> pa.Array:
    """Parse each page into its blocks (a tag token followed by the text), their roles and their total byte size."""
    pages = []
    for blocks in map(read_blocks, markup.fill_null("").to_pylist()):
        lines = [f"<{block.element}> {block.text}" for block in blocks]
        pages.append(
            (
                lines,
                [block.role for block in blocks],
                sum(len(line.encode()) for line in lines),
            )
        )
    return pa.array(pages, _PAGE)


def count_pages_per_substring(
    tokens: np.ndarray, page_ids: np.ndarray, length: int
) -> np.ndarray:
    """Count the distinct pages containing the substring of `length` tokens that starts at each token."""
    order = suffix_array(tokens, enough=length)
    padded = np.append(tokens, np.full(length, -1, tokens.dtype))
    substring_ids = (
        np.cumsum(changes(*(padded[shift:].take(order) for shift in range(length)))) - 1
    )
    n_pages = int(page_ids.max(initial=0)) + 1
    pair_keys = np.sort(substring_ids * n_pages + page_ids.take(order))
    page_counts = np.empty(len(tokens), np.int32)
    page_counts[order] = np.bincount(pair_keys[changes(pair_keys)] // n_pages).take(
        substring_ids
    )
    return page_counts


def _find_repeated_substrings(group: pa.Table) -> pa.Table:
    stream = _TokenStream(group["blocks"].combine_chunks())
    page_counts = count_pages_per_substring(
        pa.array(stream.tokens).dictionary_encode().indices.to_numpy(),
        stream.pages,
        MIN_TOKENS,
    )
    repeated = np.unique(
        stream.substrings[
            stream.within_page & (page_counts >= group["min_in_group"][0].as_py())
        ]
    )
    return pa.table(
        {"host": pa.repeat(group["host"][0], len(repeated)), "substring": repeated}
    )


def _select_page_substrings(
    pages: pa.RecordBatch, stream: _TokenStream, mask: np.ndarray
) -> pa.RecordBatch:
    substrings = _filter_list_values(
        pa.array(stream.substrings), mask, stream.page_bounds
    )
    return pages.select(["host", "digest"]).append_column("held", substrings)


def _select_candidate_substrings(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for pages in _iter_chunks(batches):
        stream = _TokenStream(pages["blocks"])
        yield _select_page_substrings(pages, stream, stream.among(pages["substrings"]))


def _select_unresolved_substrings(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the substrings needed to classify blocks that neither markup nor common substrings resolve."""
    for pages in _iter_chunks(batches):
        stream = _TokenStream(pages["blocks"])
        common = pages["substrings"]
        is_unresolved = (
            pages["roles"].flatten().to_numpy() <= MAIN
        ) & ~stream.blocks_covered_by(common)
        yield _select_page_substrings(
            pages, stream, stream.touching(is_unresolved) & ~stream.among(common)
        )


def _select_substrings_for_pass(
    wave: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pages in _iter_chunks(batches):
        stream = _TokenStream(pages["blocks"])
        yield _select_page_substrings(
            pages, stream, stream.within_page & (stream.substrings % _WAVES == wave)
        )


def _republished_block_mask(
    page_counts: np.ndarray, n_words: np.ndarray, n_unique_words: float
) -> np.ndarray:
    """Flag the repeated blocks that form a page's article, if any: the least shared ones that outweigh its unique text."""
    order = np.argsort(page_counts)
    cum_words = np.cumsum(n_words[order])
    n_pages = page_counts[order].astype(float)
    factors = np.minimum(n_pages * (n_pages - 1) / 2, _MAX_ARTICLE_FACTOR)
    qualifying_counts = n_pages[
        cum_words >= np.maximum(factors * n_unique_words, _ARTICLE_WORDS)
    ]
    return page_counts < (
        _QUOTED_FACTOR * qualifying_counts[0] if len(qualifying_counts) else 0
    )


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for pages in _iter_chunks(batches):
        stream = _TokenStream(pages["blocks"])
        offsets = _list_offsets(pages["blocks"])
        page_idx, roles = (
            np.repeat(np.arange(len(pages)), np.diff(offsets)),
            pages["roles"].flatten().to_numpy(),
        )
        n_words, is_article, is_body_text = (
            np.diff(stream.block_bounds) - 1,
            roles == CONTENT,
            roles <= MAIN,
        )

        def count_page_words(blocks: np.ndarray) -> np.ndarray:
            return np.bincount(page_idx, n_words * blocks, len(pages))[page_idx]

        is_sitewide = is_article & stream.blocks_covered_by(pages["everywhere"])
        dominates_article = 2 * count_page_words(is_sitewide) > count_page_words(
            is_article
        )
        repeated = np.where(
            is_article,
            is_sitewide & ~dominates_article,
            stream.blocks_covered_by(pages["substrings"]),
        )
        if is_body_text.any():
            common_counts = stream.pages_with(pages["substrings"], pages["counts"])
            page_counts = stream.block_sharing(
                common_counts + stream.pages_with(pages["rare"], pages["rare_counts"])
            )
            repeated |= is_body_text & (page_counts >= _TEMPLATE_PAGES)
            n_unique_words = count_page_words(~repeated & is_body_text)
            maybe_republished = (
                repeated & is_body_text & (count_page_words(is_article) == 0)
            )
            for page in np.unique(
                page_idx[
                    maybe_republished
                    & (count_page_words(maybe_republished) >= n_unique_words)
                ]
            ):
                blocks = offsets[page] + np.flatnonzero(
                    maybe_republished[offsets[page] : offsets[page + 1]]
                )
                repeated[blocks] = ~_republished_block_mask(
                    page_counts[blocks], n_words[blocks], n_unique_words[blocks[0]]
                )
        # If markup declares the main text, treat other unique text as boilerplate unless it has more words.
        declared = ~repeated & (is_article | (roles == MAIN))
        undeclared = ~repeated & (roles == UNDECLARED)
        keep_mask = declared | undeclared & (
            count_page_words(undeclared) > count_page_words(declared)
        )
        texts = pc.list_element(
            pc.split_pattern(pages["blocks"].flatten(), " ", max_splits=1), 1
        )
        yield pa.record_batch(
            {
                "page_id": pages["page_id"],
                "url": pages["url"],
                "text": pc.binary_join(
                    _filter_list_values(texts, keep_mask, offsets), "\n"
                ),
                "n_blocks": np.diff(offsets),
                "n_repeated": np.bincount(page_idx[repeated], minlength=len(pages)),
            }
        )


def _compute_host_thresholds(parsed: DataFrame, group_bytes: int) -> DataFrame:
    """Compute each host's `n_groups` and its distinct-page thresholds for common (`min_pages`) and sitewide substrings."""
    n_pages = F.count("*")
    n_groups = F.greatest(
        F.least(
            F.ceil(F.sum("size") / group_bytes), F.floor(n_pages / MIN_GROUP_PAGES)
        ),
        F.lit(1),
    )
    min_common = F.greatest(
        F.lit(2),
        F.least(n_pages, F.lit(_TEMPLATE_PAGES)),
        F.ceil(_COMMON_SHARE * n_pages),
    )
    min_sitewide = F.greatest(F.lit(_CONTENT_PAGES), F.ceil(_CONTENT_SHARE * n_pages))
    agg_exprs = (
        n_groups.alias("n_groups"),
        min_common.alias("min_pages"),
        min_sitewide.alias("min_everywhere"),
    )
    return (
        parsed.select("host", "digest", "size")
        .distinct()
        .groupBy("host")
        .agg(*agg_exprs)
    )


def _find_candidate_substrings(parsed: DataFrame, hosts: DataFrame) -> DataFrame:
    """Return each host's sorted `substrings` that meet the page threshold in at least one group's suffix array."""
    grouped = skew_safe_left_join(parsed, hosts, ["host"], "page_id").select(
        "host",
        F.pmod("digest", "n_groups").alias("group"),
        F.ceil(F.col("min_pages") / F.col("n_groups")).alias("min_in_group"),
        "blocks",
    )

    def find_in_pass(wave: int) -> DataFrame:
        deduped = grouped.filter(
            F.pmod(F.xxhash64("host", "group"), F.lit(_WAVES)) == wave
        ).distinct()
        repeats = deduped.groupBy("host", "group").applyInArrow(
            _find_repeated_substrings, "host long, substring long"
        )
        return stored(repeats, "substrings")

    candidates = reduce(DataFrame.union, map(find_in_pass, range(_WAVES)))
    return candidates.groupBy("host").agg(
        F.sort_array(F.collect_set("substring")).alias("substrings")
    )


def _build_host_templates(parsed: DataFrame, hosts: DataFrame) -> DataFrame:
    """Return each host's sorted common `substrings`, their page `counts` and the sitewide subset (`everywhere`).

    Each occurs on at least a tenth of the pages, so the list is bounded by ten times the average tokens per page.
    """
    sitewide_substring = F.when(
        F.col("count") >= F.col("min_everywhere"), F.col("substring")
    )
    return (
        _join_substring_lists(
            parsed, stored(_find_candidate_substrings(parsed, hosts), "candidates")
        )
        .select("host", "digest", "blocks", "size", "substrings")
        .mapInArrow(_select_candidate_substrings, _HELD_LAYOUT)
        .distinct()
        .select("host", F.explode(F.array_distinct("held")).alias("substring"))
        .groupBy("host", "substring")
        .count()
        .join(hosts, "host")
        .filter(F.col("count") >= F.col("min_pages"))
        .groupBy("host")
        .agg(
            F.sort_array(F.collect_list(F.struct("substring", "count"))).alias("found"),
            F.sort_array(F.collect_list(sitewide_substring)).alias("everywhere"),
        )
        .selectExpr(
            "host",
            "found.substring AS substrings",
            "found.count AS counts",
            "everywhere",
        )
    )


def _find_rare_repeats(
    parsed: DataFrame, hosts: DataFrame, templates: DataFrame
) -> DataFrame:
    """Return, per `digest`, the sorted unresolved substrings on at least `_TEMPLATE_PAGES` pages (`rare`, `rare_counts`).

    Counts cover all blocks of all pages of the host. Each list is bounded by the length of its page.
    """
    join_keys = ["host", "substring"]
    substring = F.explode(F.array_distinct("held")).alias("substring")
    # On smaller hosts, every substring that meets the template threshold is already common.
    large_hosts = hosts.filter(F.col("min_pages") > _TEMPLATE_PAGES).select("host")
    candidate_pages = semi_join(
        parsed.filter(F.array_min("roles") <= MAIN), large_hosts, large_hosts.count()
    )
    page_substrings = _join_substring_lists(
        candidate_pages, templates.select("host", "substrings")
    ).mapInArrow(_select_unresolved_substrings, _HELD_LAYOUT)
    page_substrings = stored(
        page_substrings.filter(F.size("held") > 0).distinct(), "unsettled"
    )
    n_pages, n_unresolved = page_substrings.agg(
        F.count("*"), F.sum(F.size("held"))
    ).first()
    if not n_pages:
        return page_substrings.select(
            "digest", F.col("held").alias("rare"), F.col("held").alias("rare_counts")
        )
    unresolved = page_substrings.select("host", "digest", substring)
    affected_hosts = materialize(page_substrings.select("host").distinct())
    pages = semi_join(parsed, affected_hosts, affected_hosts.count()).select(
        "host", "digest", "blocks", "size"
    )

    def count_in_pass(wave: int) -> DataFrame:
        occurrences = pages.mapInArrow(
            partial(_select_substrings_for_pass, wave), _HELD_LAYOUT
        ).select("host", "digest", substring)
        if n_unresolved <= MAX_BROADCAST_ROWS:
            occurrences = occurrences.join(
                F.broadcast(unresolved.select(join_keys)), join_keys, "left_semi"
            )
        page_counts = occurrences.groupBy(join_keys).agg(
            F.count_distinct("digest").alias("count")
        )
        return stored(page_counts.filter(F.col("count") >= _TEMPLATE_PAGES), "counts")

    counts = reduce(DataFrame.union, map(count_in_pass, range(_WAVES)))
    return (
        unresolved.join(broadcast_if_small(counts, counts.count()), join_keys)
        .groupBy("digest")
        .agg(
            F.sort_array(F.collect_list(F.struct("substring", "count"))).alias("found")
        )
        .select(
            "digest",
            F.col("found.substring").alias("rare"),
            F.col("found.count").alias("rare_counts"),
        )
    )


def _join_substring_lists(parsed: DataFrame, substring_lists: DataFrame) -> DataFrame:
    """Left-join pages to the materialized `substring_lists`, whose first two columns are the join key and longest list.

    Uses a broadcast join if the total number of list elements is small enough, and a salted join otherwise.
    """
    join_key, longest_list_col, *_ = substring_lists.columns
    if (
        substring_lists.agg(F.sum(F.size(longest_list_col))).first()[0] or 0
    ) <= MAX_BROADCAST_ROWS:
        return parsed.join(F.broadcast(substring_lists), join_key, "left")
    return salted_left_join(
        parsed, substring_lists, join_key, F.struct("page_id", "digest")
    )


def extract_main_text(pages: DataFrame, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Return (page_id, url, text, n_blocks, n_repeated) for each row of `pages` (page_id, url, html).

    `text` holds the retained blocks in page order, one per line. `n_repeated` is how many of the `n_blocks` were
    classified as template. Blocks marked up as boilerplate are always dropped, but count towards `n_repeated` only if
    they are common on their host. Each task sorts about `group_bytes` of visible text at a time, or `MIN_GROUP_PAGES`
    pages if that is larger; neither setting affects the result. Pages are never truncated.

    Null HTML is treated as empty and yields empty text. Pages without a host are grouped under one host. Pages with
    identical blocks, such as duplicate rows, are counted once but all are returned. Null IDs are preserved and other
    columns are ignored. Empty input yields empty output.
    """
    page = map_texts(_parse_pages, _PAGE_LAYOUT, F.make_valid_utf8("html")).alias(
        "page"
    )
    with_host = pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.xxhash64(extract_host(F.col("url"))).alias("host"),
        page,
    )
    digest = F.xxhash64("host", "page.blocks").alias("digest")
    parsed = stored(
        with_host.select("page_id", "url", "host", "page.*", digest), "blocks"
    )
    non_empty = parsed.filter(F.col("size") > 0)
    hosts = materialize(_compute_host_thresholds(non_empty, group_bytes))
    templates = materialize_with_cleanup(
        partial(_build_host_templates, non_empty, hosts), "templates"
    )
    rare_repeats = materialize_with_cleanup(
        partial(_find_rare_repeats, non_empty, hosts, templates), "rare-repeats"
    )
    return _join_substring_lists(
        _join_substring_lists(parsed, rare_repeats), templates
    ).mapInArrow(
        _extract_text_batches,
        "page_id long, url string, text string, n_blocks long, n_repeated long",
    )
