"""Detect and remove passages that are exact or near duplicates of an earlier passage.

1. Join each seed (a k-mer selected by its hash) to at most two early occurrences of that k-mer in the
   corpus, so the match count is linear rather than quadratic in the number of documents sharing a passage.
2. Chain the matches of each (document, source) pair collinearly, with gap costs. Skip matches that span
   few words when the texts diverge on both sides of them (see ``flanks``).
3. Fetch the blocks of word hashes around each chain from both documents, never the full texts, and align
   them to find the exact passage boundaries and edit count.
4. Run an exact-match pass to recover verbatim repeats whose seeds all first occur in shorter fragments.

The first occurrence, ordered by document id and then position, is the one that is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricemend.llm.batches import (
    Batches,
    from_binary,
    concat_ranges,
    run_offsets,
    rebatch_by_text_size,
    to_binary,
    rebatch_on_key_boundaries,
)
from pricemend.llm.chaining import (
    Match,
    PassageSettings,
    find_collinear_chains,
    passages,
    split_at_gaps,
)
from pricemend.llm.flanks import FLANK_WORDS, flanks_match, outer_flanks
from pricemend.llm.frames import (
    filter_by_ids,
    select_ids_and_texts,
    require_one_text_per_id,
    stage,
)
from pricemend.llm.seed_join import find_recurring_seeds, match_seeds
from pricemend.llm.spans import SPANS_TYPE, broadcast_if_small, merge_spans
from pricemend.llm.verbatim_repeats import find_missed_repeats
from pricemend.llm.words import Words
from pricemend.sources.workspace import new_scratch_path, scratch_scope

_BLOCK_WORDS = 256
_MATCH_COLUMNS = (
    "doc_id",
    "source_id",
    "start",
    "source_start",
    "length",
    "flanks",
    "source_flanks",
)
_CHAIN_SCHEMA = "doc_id long, source_id long, start int, end int, source_start int, source_end int, matches binary"
_PASSAGE_SCHEMA = (
    "doc_id long, start int, end int, source_id long, source_start int, source_end int, edits int, "
    f"verbatim {SPANS_TYPE}"
)


def find_repeats(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Find all passages that duplicate text from an earlier document or from earlier in the same document.

    Returns ``doc_id``, ``start`` and exclusive ``end`` as zero-based word offsets, the same for the source, and
    ``edits``. Word matching is case- and punctuation-sensitive. Passages with different sources may overlap.
    Any ``min_words`` consecutive words that also appear in a document with a smaller id are covered.
    Null, blank and short texts yield no passages, rows with a null id are skipped, and duplicate rows count
    once. Raises ``ValueError`` if an id has conflicting texts. Other columns are ignored, and
    empty input returns no rows.
    """
    spark = docs.sparkSession
    docs = select_ids_and_texts(docs).where(isnotnull("doc_id"))
    result_path = new_scratch_path(spark)
    with scratch_scope(spark):
        doc_stats = stage(
            docs.selectExpr(
                "doc_id", "xxhash64(text) AS digest", "octet_length(text) AS n_bytes"
            )
        )
        require_one_text_per_id(doc_stats)
        seeds = find_recurring_seeds(
            docs, doc_stats.agg(F.sum("n_bytes")).first()[0] or 0, settings
        )
        chains = stage(
            _chain_matches(match_seeds(seeds), settings).withColumn(
                "chain", monotonically_increasing_id()
            )
        )
        matched_ids = chains.select(
            explode(array("doc_id", "source_id")).alias("doc_id")
        )
        blocks = _word_blocks(filter_by_ids(docs, matched_ids, keep=True))
        aligned = stage(
            _align(
                _requests(chains, settings).join(blocks, ["owner", "block"]), settings
            )
        )
        return stage(
            aligned.drop("verbatim").unionByName(
                find_missed_repeats(docs, seeds, aligned, settings)
            ),
            result_path,
        )


def remove_repeats(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """Remove the passages found by ``find_repeats`` from ``text``, preserving all other columns of ``docs``.

    Adds or replaces ``removed_spans`` (merged, as word offsets into the original text), ``n_removed_words``,
    and ``shares_passage``, which is also true for source documents. Whitespace following a passage is removed too.
    Texts without repeats, including null texts, are unchanged.
    """
    repeat_spans = repeats.select("doc_id", struct("start", "end").alias("span"))
    with_sources = repeat_spans.unionByName(
        repeats.select(col("source_id").alias("doc_id")), allowMissingColumns=True
    )
    spans = broadcast_if_small(
        with_sources.groupBy("doc_id").agg(
            merge_spans(collect_set("span")).alias("spans")
        )
    )
    joined = docs.select("doc_id", struct("*").alias("row")).join(
        spans, "doc_id", "left"
    )

    @arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(_remove_spans(texts, spans), pa.string())

    text = col("row.text")
    removed_spans = coalesce("spans", array())
    row = (
        col("row")
        .withField(
            "text",
            coalesce(remove_spans_udf(when(isnotnull("spans"), text), "spans"), text),
        )
        .withField("removed_spans", removed_spans)
        .withField(
            "n_removed_words",
            aggregate(
                removed_spans, lit(0), lambda acc, span: acc + span.end - span.start
            ),
        )
        .withField("shares_passage", isnotnull("spans"))
    )
    return joined.select(inline(array(row)))


def _chain_matches(matches: DataFrame, settings: PassageSettings) -> DataFrame:
    """Build the chains for each (document, source) pair. A pair has at most twice as many matches as seeds."""
    schema = to_arrow_schema(StructType.fromDDL(_CHAIN_SCHEMA))

    def build_chains(batches: Batches) -> Batches:
        for batch in rebatch_on_key_boundaries(batches, "pair"):
            columns = np.array([batch[name].to_numpy() for name in _MATCH_COLUMNS])
            runs, rows = (
                _filter_candidate_runs(
                    _merge_diagonal_runs(columns, settings), settings
                ),
                [],
            )
            for start, end in pairwise(run_offsets(*runs[:2])):
                pair_matches = [
                    Match(*match) for match in runs[2:, start:end].T.tolist()
                ]
                for full_chain in find_collinear_chains(
                    pair_matches, settings.gap_cost
                ):
                    for chain in split_at_gaps(
                        full_chain, 2 * _extension_margin(settings)
                    ):
                        bounds = (
                            chain[0].start,
                            chain[-1].end,
                            chain[0].source_start,
                            chain[-1].source_end,
                        )
                        rows.append(
                            (
                                *runs[:2, start],
                                *bounds,
                                np.array(chain, np.int32).tobytes(),
                            )
                        )
            if rows:
                yield pa.record_batch(list(zip(*rows)), schema=schema)

    partitioned = matches.repartition("doc_id", "source_id").withColumn(
        "pair", xxhash64("doc_id", "source_id")
    )
    return partitioned.sortWithinPartitions("pair").mapInArrow(
        build_chains, _CHAIN_SCHEMA
    )


def _extension_margin(settings: PassageSettings) -> int:
    """Return the minimum margin, in words, available for extending a chain beyond its seeds."""
    return settings.min_words + settings.max_gap


def _merge_diagonal_runs(matches: np.ndarray, settings: PassageSettings) -> np.ndarray:
    """Sort matches by document, source and start, and merge those that overlap on the same diagonal."""
    matches = matches[:, np.lexsort(matches[3::-1])]
    (doc, source, start, source_start, length), flanks = np.split(matches, [5])
    on_same_diagonal = (np.diff([doc, source, start - source_start]) == 0).all(axis=0)
    extends_run = on_same_diagonal & (np.diff(start) <= length[:-1] + settings.window)
    first_idx = np.flatnonzero(np.append(True, ~extends_run))
    last_idx = np.flatnonzero(np.append(~extends_run, True))
    run_lengths = np.maximum.reduceat(start + length, first_idx) - start[first_idx]
    return np.vstack(
        [
            matches[:4, first_idx],
            run_lengths,
            outer_flanks(flanks[:, first_idx], flanks[:, last_idx]),
        ]
    )


def _filter_candidate_runs(runs: np.ndarray, settings: PassageSettings) -> np.ndarray:
    """Keep groups of nearby runs that nearly reach ``min_words`` or have matching flanks, and drop the flank fields."""
    doc, source, start, _, length, *flanks = runs
    has_large_gap = np.diff(start) > length[:-1] + settings.min_words
    is_group_start = np.append(
        True, (np.diff([doc, source]) != 0).any(axis=0) | has_large_gap
    )
    first_idx = np.flatnonzero(is_group_start)
    is_long = (
        np.maximum.reduceat(start + length, first_idx) - start[first_idx]
        >= settings.min_words - 2 * FLANK_WORDS
    )
    has_flank_match = np.logical_or.reduceat(
        flanks_match(*flanks, settings.min_identity), first_idx
    )
    return runs[:5, (is_long | has_flank_match)[np.cumsum(is_group_start) - 1]]


def _requests(chains: DataFrame, settings: PassageSettings) -> DataFrame:
    """Explode each chain into one row per required word block. Only the first row holds the chain's matches."""

    def block_keys(
        is_source: bool, id_col: str, start_col: str, end_col: str
    ) -> Column:
        first_block = floor(
            greatest(col(start_col) - _extension_margin(settings), lit(0))
            / _BLOCK_WORDS
        )
        last_block = floor((col(end_col) + _extension_margin(settings)) / _BLOCK_WORDS)
        side_cols = lit(is_source).alias("is_source"), col(id_col).alias("owner")
        return transform(
            sequence(first_block, last_block),
            lambda block: struct(*side_cols, block.alias("block")),
        )

    required_blocks = concat(
        block_keys(False, "doc_id", "start", "end"),
        block_keys(True, "source_id", "source_start", "source_end"),
    )
    requests = chains.select(
        "chain", "matches", posexplode(required_blocks).alias("number", "request")
    )
    return requests.select(
        "chain", "request.*", when(col("number") == 0, col("matches")).alias("matches")
    )


def _word_blocks(docs: DataFrame) -> DataFrame:
    def split_into_blocks(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            words = Words.of(batch["text"])
            n_blocks = -(-words.counts() // _BLOCK_WORDS)
            row_idx = np.repeat(np.arange(len(batch)), n_blocks)
            block_idx = concat_ranges(0, n_blocks)
            offsets = np.append(
                words.bounds[row_idx] + block_idx * _BLOCK_WORDS, words.bounds[-1]
            )
            packed_hashes = to_binary(words.hashes().astype(np.uint32), offsets)
            yield pa.record_batch(
                {
                    "owner": batch["doc_id"].take(row_idx),
                    "block": block_idx,
                    "words": packed_hashes,
                }
            )

    return docs.mapInArrow(split_into_blocks, "owner long, block long, words binary")


def _align(chain_blocks: DataFrame, settings: PassageSettings) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_PASSAGE_SCHEMA))

    def align_partition(batches: Batches) -> Batches:
        for batch in rebatch_on_key_boundaries(batches, "chain"):
            if rows := list(_align_chains(batch, settings)):
                yield pa.record_batch(list(zip(*rows)), schema=schema)

    sorted_blocks = chain_blocks.repartition("chain").sortWithinPartitions(
        "chain", "is_source", "block"
    )
    by_passage = sorted_blocks.mapInArrow(align_partition, _PASSAGE_SCHEMA).groupBy(
        "doc_id", "start", "end"
    )
    earliest_source = F.min(
        struct("source_id", "source_start", "source_end", "edits", "verbatim")
    ).alias("source")
    return by_passage.agg(earliest_source).select("doc_id", "start", "end", "source.*")


def _align_chains(batch: pa.RecordBatch, settings: PassageSettings) -> Iterator[tuple]:
    """Align each chain on its document and source blocks, deduplicating blocks that come from duplicate input rows."""
    keys = [
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("chain", "is_source", "block", "owner")
    ]
    unique_idx = run_offsets(*keys)[:-1]
    chain, is_source, block, owner = (key[unique_idx] for key in keys)
    words, offsets = from_binary(batch["words"].take(unique_idx), np.uint32)
    side_offsets = run_offsets(chain, is_source).tolist()
    for doc_idx, source_idx, end_idx in zip(
        side_offsets[0::2], side_offsets[1::2], side_offsets[2::2]
    ):
        doc_offset, source_offset = (
            int(block[doc_idx]) * _BLOCK_WORDS,
            int(block[source_idx]) * _BLOCK_WORDS,
        )
        seeds = np.frombuffer(
            batch["matches"][unique_idx[doc_idx]].as_py(), np.int32
        ).reshape(-1, 3)
        seeds = [
            Match(*seed) for seed in (seeds - (doc_offset, source_offset, 0)).tolist()
        ]
        doc_words = words[offsets[doc_idx] : offsets[source_idx]]
        source_words = words[offsets[source_idx] : offsets[end_idx]]
        for runs, edits in passages(doc_words, source_words, seeds, settings):
            doc_span = (
                owner[doc_idx],
                runs[0].start + doc_offset,
                runs[-1].end + doc_offset,
            )
            source_span = (
                owner[source_idx],
                runs[0].source_start + source_offset,
                runs[-1].source_end + source_offset,
            )
            verbatim = [
                (run.start + doc_offset, run.end + doc_offset)
                for run in runs
                if run.length >= settings.min_words
            ]
            # Within a single document, an alignment can drift into a self-match.
            if source_span[0] != doc_span[0] or (
                source_span[1] < doc_span[1] and source_span[2] < doc_span[2]
            ):
                yield *doc_span, *source_span, edits, verbatim


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Iterator[bytes | None]:
    for batch in rebatch_by_text_size(
        [pa.record_batch({"text": texts, "spans": spans})]
    ):
        words = Words.of(batch["text"])
        for row, row_spans in enumerate(batch["spans"].to_pylist()):
            if row_spans is None:
                yield None
                continue
            text_start = words.byte_bounds[row]
            text_end = words.byte_bounds[row + 1] - 1
            word_starts = np.append(
                words.starts[words.bounds[row] : words.bounds[row + 1]], text_end
            )
            offsets = [
                text_start,
                *word_starts.take(
                    [span[field] for span in row_spans for field in ("start", "end")],
                    mode="clip",
                ),
                text_end,
            ]
            yield b"".join(
                words.data[start:end]
                for start, end in zip(offsets[0::2], offsets[1::2])
            )
