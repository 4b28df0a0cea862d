"""An exact similarity join of documents on the Jaccard similarity of their word shingles.

1. Shingles are counted over the corpus. Two similar sets must overlap in their *prefixes*, the few rarest
   shingles of each (Bayardo, Ma and Srikant, "Scaling up all pairs similarity search", 2007). Most documents
   have no prefix shingle that occurs elsewhere, and are pruned. Identical sets are deduplicated.
2. Each remaining set is indexed on one *page*, an index shard of bounded size. Its smallest shared shingle
   determines the page, so similar sets are usually co-located. A large cluster is salted across many pages.
3. Each set probes its own page, and every other page that indexes one of its prefix shingles (where it is
   flagged as a ``visitor``). Each page runs a T-occurrence search on its inverted lists (``divide_skip``).

When only clusters are needed, links between sets already known to be connected are redundant, so the
search skips them. Pages first link their own sets and a few representatives (``pilot``) from other pages,
which connects a large cluster in linear time. Then only sets in smaller clusters probe the pages of larger
ones. Every link is either found or lies within a cluster.

Shingles are compared by 64-bit hashes: two sets of 10,000 have a collision probability of 5 in 10^12.
"""

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    lit,
    min_by,
    pmod,
    shiftleft,
    xxhash64,
)

from roadzones.functions.batches import column, to_list_array
from roadzones.llm import arrays
from roadzones.llm.blocks import Blocks, lookup_document_frequencies
from roadzones.llm.divide_skip import InvertedIndex
from roadzones.llm.jobs import materialise_step, get_shuffle_partitions
from roadzones.llm.shingles import shingle_sets
from roadzones.operators.components import connected_components
from roadzones.operators.skew import repartition_fixed, with_group_totals

SHINGLE_WORDS = 5
THRESHOLD = 0.8
POSTINGS_PER_PAGE = 200_000

# Each set counts as at least this many postings, which bounds the number of sets per page.
_MIN_WEIGHT = 1000
_SHINGLES_PER_BYTE = 1 / 6

# Fields common to identical sets. ``home`` is the smallest shared shingle, and ``holders`` is its document frequency.
_SET_FIELDS = "n_shingles bigint, n_own bigint, shared binary, prefix array<bigint>, home bigint, holders bigint"
_PROFILE_SCHEMA = f"doc_id bigint, digest binary, {_SET_FIELDS}"
_LINK_SCHEMA = "a bigint, b bigint, n_common bigint, n_union bigint"


def _profile_documents(
    docs: pa.Table, answers: pa.Table, width: int, threshold: Fraction
) -> pa.Table:
    """Compute each document's set size, plus a ``digest`` and the search fields if it passes the prefix filter."""
    shingles, offsets = shingle_sets(docs["text"], width)
    doc_freqs = lookup_document_frequencies(answers, shingles)
    sizes = np.diff(offsets)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    n_unshared = arrays.row_sums(doc_freqs == 1, offsets)
    prefix_lengths = ((sizes - min_overlap + 1 - n_unshared) * (sizes > 0)).clip(0)

    digests = [None] * len(sizes)
    shared = [None] * len(sizes)
    prefixes = [shingles[:0]]
    min_shingles = np.zeros(len(sizes), np.uint64)
    min_shingle_freqs = np.zeros(len(sizes), np.int64)
    for row in np.flatnonzero(prefix_lengths):
        tokens = shingles[offsets[row] : offsets[row + 1]]
        freqs = doc_freqs[offsets[row] : offsets[row + 1]]
        digests[row] = hashlib.sha256(tokens).digest()
        tokens = tokens[freqs > 1]
        freqs = freqs[freqs > 1]
        shared[row], min_shingles[row], min_shingle_freqs[row] = (
            tokens.tobytes(),
            tokens[0],
            freqs[0],
        )
        prefixes.append(tokens[np.argsort(freqs, kind="stable")[: prefix_lengths[row]]])
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "digest": pa.array(digests, pa.binary()),
            "n_shingles": sizes,
            "n_own": n_unshared,
            "shared": pa.array(shared, pa.binary()),
            "prefix": to_list_array(
                pa.array(np.concatenate(prefixes).view(np.int64)), prefix_lengths
            ),
            "home": min_shingles.view(np.int64),
            "holders": min_shingle_freqs,
        }
    )


class _PageIndex:
    """Inverted index over one page's sets. Sets with the same ``label`` need no link between them."""

    def __init__(self, sets: pa.Table, threshold: Fraction, every_link: bool):
        tokens, offsets = arrays.unpack_binary(sets["shared"], np.uint64)
        self._index = InvertedIndex(tokens, offsets)
        self._n_shared = np.diff(offsets)
        self._sizes = column(sets, "n_shingles")
        self._labels = column(sets, "label").copy()
        self._threshold = threshold
        self._every_link = every_link
        self._merged_into: dict[int, int] = {}

    def _current(self, label: int) -> int:
        while label in self._merged_into:
            label = self._merged_into[label]
        return label

    def _links_of(
        self, query: np.ndarray, size: int, label: int, start: int
    ) -> Iterator[tuple[int, int, int, int]]:
        numerator, denominator = self._threshold.as_integer_ratio()
        min_overlap = -(-(size + self._sizes) * numerator // (numerator + denominator))
        candidate_mask = bytearray(
            (np.minimum(self._n_shared, len(query)) >= min_overlap)
            & (self._labels != label)
        )
        candidate_mask[:start] = bytes(start)
        for match_index, overlap in self._index.search(
            query, min_overlap, candidate_mask
        ):
            match_label = int(self._labels[match_index])
            yield min(label, match_label), max(
                label, match_label
            ), overlap, size + self._sizes[match_index] - overlap
            if not self._every_link:
                np.frombuffer(candidate_mask, bool)[self._labels == match_label] = False
                self._labels[self._labels == label] = self._merged_into[label] = (
                    match_label
                )
                label = match_label

    def links(
        self, queries: pa.Table | pa.RecordBatch, own: bool
    ) -> Iterator[pa.RecordBatch]:
        """Yield the links for ``queries``. In a self-join (``own``), each set is compared only with later sets."""
        tokens, offsets = arrays.unpack_binary(queries["shared"], np.uint64)
        matches = []
        for row, (size, label) in enumerate(
            zip(queries["n_shingles"].to_pylist(), queries["label"].to_pylist())
        ):
            query = tokens[offsets[row] : offsets[row + 1]]
            matches += self._links_of(
                query, size, self._current(label), row + 1 if own else 0
            )
        if matches:
            yield pa.record_batch(
                list(np.array(matches, np.int64).T), ["a", "b", "n_common", "n_union"]
            )


def _search_pages(
    batches: Iterator[pa.RecordBatch],
    threshold: Fraction,
    every_link: bool,
    own_sets_too: bool,
) -> Iterator[pa.RecordBatch]:
    """Buffer and index each page's own sets, which come first, then stream any number of probe rows against them."""
    for page_batches in arrays.group_sorted_batches(batches, "page"):
        build_batches = []
        for batch in page_batches:
            build_batches.append(batch[: batch["visitor"].false_count])
            if len(probe_batch := batch[len(build_batches[-1]) :]):
                break
        page_index = _PageIndex(
            sets := pa.Table.from_batches(build_batches), threshold, every_link
        )
        if own_sets_too:
            yield from page_index.links(sets, own=True)
        for batch in chain([probe_batch], page_batches):
            yield from page_index.links(batch, own=False)


def _relabel(df: DataFrame, links: DataFrame) -> DataFrame:
    """Replace each ``label`` with the smallest label in its connected component of ``links``."""
    components = connected_components(links.select("a", "b")).toDF("label", "lowest")
    return (
        df.join(components, "label", "left")
        .withColumn("label", coalesce("lowest", "label"))
        .drop("lowest")
    )


class _PagedSets:
    """Materialised ``profiles`` of all documents, and the distinct candidate ``sets`` with their assigned pages."""

    def __init__(
        self, docs: DataFrame, width: int, threshold: float, page_postings: int
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle needs a word at least, and the threshold must be above 0 and at most 1"
            )
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._sets_per_page = max(1, page_postings // _MIN_WEIGHT)
        blocks = Blocks.deal(docs)
        shared_shingles = blocks.shared_keys(
            lambda texts: shingle_sets(texts, width)[0], _SHINGLES_PER_BYTE
        )
        profile = partial(_profile_documents, width=width, threshold=self.threshold)
        self.profiles = materialise_step(
            blocks.apply(shared_shingles, profile, _PROFILE_SCHEMA)
        )
        self._searchable = self.profiles.filter(
            "digest IS NOT NULL AND doc_id IS NOT NULL"
        )

        weight = greatest("n_shingles", lit(_MIN_WEIGHT))
        n_postings = self._searchable.agg(F.sum(weight)).first()[0] or 0
        n_pages = max(
            4 * get_shuffle_partitions(docs.sparkSession),
            math.ceil(n_postings / page_postings),
        )
        salt = pmod(xxhash64("digest"), ceil(col("holders") * weight / page_postings))
        set_fields = (
            first(name).alias(name)
            for name in self.profiles.drop("doc_id", "digest").columns
        )
        sets = self._searchable.groupBy("digest").agg(
            F.min("doc_id").alias("set_id"), *set_fields
        )
        self.sets = materialise_step(
            sets.withColumn("page", pmod(xxhash64("home", salt), lit(n_pages)))
        )

    def crossings(self) -> DataFrame:
        """Return ``token, page, set_id, pilot`` for the prefix shingles that span multiple pages.

        ``pilot`` is the shingle's representative: of the sets indexed under it, the one with the fewest unshared shingles.
        """
        rank = shiftleft("n_own", 24) + pmod("set_id", lit(1 << 24))
        postings = self.sets.select(
            "set_id", "page", rank.alias("oddness"), explode("prefix").alias("token")
        )
        page_aggs = [
            min_by("set_id", "oddness").alias("pilot"),
            F.min("oddness").alias("oddness"),
        ]
        by_token = Window.partitionBy("token")
        token_aggs = [
            min_by("pilot", "oddness").over(by_token).alias("pilot"),
            count("*").over(by_token).alias("n"),
        ]
        token_pages = (
            postings.groupBy("token", "page")
            .agg(*page_aggs)
            .select("token", "page", *token_aggs)
        )
        return materialise_step(
            postings.join(token_pages.filter("n > 1"), ["token", "page"]).drop(
                "oddness", "n"
            )
        )

    def _search(
        self, page_rows: DataFrame, every_link: bool, own_sets_too: bool
    ) -> DataFrame:
        rows = repartition_fixed(
            page_rows.select("page", "visitor", "label", "n_shingles", "shared"), "page"
        )
        search = partial(
            _search_pages,
            threshold=self.threshold,
            every_link=every_link,
            own_sets_too=own_sets_too,
        )
        return materialise_step(
            rows.sortWithinPartitions("page", "visitor", "label").mapInArrow(
                search, _LINK_SCHEMA
            )
        )

    def link_sets(self, probes: DataFrame, every_link: bool) -> DataFrame:
        """Find links among each page's sets, and between those and the sets that ``probes`` routes to the ``page``."""
        sets = self.sets.withColumns({"label": col("set_id"), "visitor": lit(False)})
        probe_rows = (
            sets.drop("page").join(probes, "set_id").withColumn("visitor", lit(True))
        )
        return self._search(sets.unionByName(probe_rows), every_link, own_sets_too=True)

    def link_classes(self, probes: DataFrame, labels: DataFrame) -> DataFrame:
        """Find links between the ``label`` of each probing set and the labels of the sets on its target page.

        Pages without probes are skipped. A page with many probes is replicated, and they are spread across the replicas.
        """
        replica_counts = materialise_step(
            probes.groupBy("page").agg(
                ceil(count("*") / self._sets_per_page).alias("copies")
            )
        )
        build_rows = self.sets.join(replica_counts, "page").selectExpr(
            "set_id",
            "page",
            "false AS visitor",
            "explode(sequence(0, copies - 1)) AS copy",
        )
        probe_rows = probes.join(replica_counts, "page").selectExpr(
            "set_id", "page", "true", "pmod(xxhash64(set_id), copies)"
        )
        page_rows = (
            build_rows.union(probe_rows)
            .join(labels, "set_id")
            .join(self.sets.withColumnRenamed("page", "own"), "set_id")
        )
        page_rows = page_rows.filter("visitor OR page = own").withColumn(
            "page", xxhash64("page", "copy")
        )
        return self._search(page_rows, every_link=False, own_sets_too=False)

    def per_document(self, labels: DataFrame, name: str) -> DataFrame:
        """Return one row per document, with its ``digest``'s ``label`` in column ``name``, defaulting to its own id."""
        columns = ["doc_id", "n_shingles"]
        singletons = self.profiles.filter("digest IS NULL OR doc_id IS NULL").select(
            *columns, col("doc_id").alias(name)
        )
        return singletons.union(
            self._searchable.join(labels.select("digest", "label"), "digest").select(
                *columns, "label"
            )
        )


def cluster_similar_documents(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    page_postings: int = POSTINGS_PER_PAGE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Words are split on ASCII whitespace, with A-Z lower-cased. A document's set is its distinct shingles of
    ``width`` words, or all its words as one shingle if it has fewer. Two documents are linked when the Jaccard
    similarity of their sets is at least ``threshold``. The comparison uses integers, so exact ties are linked.

    A NULL, empty or blank text has no shingles and no links. Texts are never truncated. A row with a NULL id
    has no links and a NULL component. Repeated rows are treated as duplicates. Rows with the same id are each
    linked by their own text, but two sets with the same smallest id share a cluster. Other columns are
    not read, and empty input gives an empty result.
    """
    paged = _PagedSets(docs, width, threshold, page_postings)
    cross_page_postings = paged.crossings()
    representatives = cross_page_postings.select(
        col("pilot").alias("set_id"), "page"
    ).distinct()
    labels = paged.sets.select("set_id", col("set_id").alias("label")).distinct()
    labels = materialise_step(
        _relabel(labels, paged.link_sets(representatives, every_link=False))
    )

    labels_with_sizes = with_group_totals(
        labels, ["label"], "set_id", n_sets=(F.sum, lit(1))
    )
    ranks = labels_with_sizes.selectExpr("set_id", "struct(n_sets, label) AS rank")
    ranked = materialise_step(cross_page_postings.drop("pilot").join(ranks, "set_id"))
    page_max_ranks = (
        ranked.groupBy("token", "page")
        .agg(F.max("rank").alias("strongest"))
        .withColumnRenamed("page", "host")
    )
    # Filter out each shingle's largest cluster first, so that its sets do not fan out in the join with the pages.
    token_max_ranks = ranked.groupBy("token").agg(F.max("rank").alias("rank"))
    candidates = ranked.join(token_max_ranks, ["token", "rank"], "left_anti").join(
        page_max_ranks, "token"
    )
    probes = candidates.filter("strongest > rank AND host != page").select(
        "set_id", col("host").alias("page")
    )
    links = paged.link_classes(materialise_step(probes.distinct()), labels)
    return paged.per_document(
        paged.sets.join(_relabel(labels, links), "set_id"), "component_id"
    )


class SimilarPairs(NamedTuple):
    """``members`` has ``doc_id, n_shingles, set_id``, and ``links`` has ``a, b, n_common, n_union`` with a < b."""

    members: DataFrame
    links: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    page_postings: int = POSTINGS_PER_PAGE,
) -> SimilarPairs:
    """Find all similar pairs of distinct shingle sets, each set identified by its smallest document id.

    Sets, links and edge cases are as in ``cluster_similar_documents``. Prefer that function for deduplication:
    the number of links in a cluster of near-duplicates grows quadratically with its size.
    """
    paged = _PagedSets(docs, width, threshold, page_postings)
    cross_page_postings = paged.crossings()
    token_pages = cross_page_postings.select(
        "token", col("page").alias("host")
    ).distinct()
    probes = (
        cross_page_postings.join(token_pages, "token")
        .filter("host > page")
        .select("set_id", col("host").alias("page"))
    )
    members = paged.per_document(
        paged.sets.withColumn("label", col("set_id")), "set_id"
    )
    return SimilarPairs(members, paged.link_sets(probes.distinct(), every_link=True))
