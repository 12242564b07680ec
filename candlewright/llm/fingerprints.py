"""Document fingerprints built from the shingle hashes below a fixed fraction of the hash range.

All texts use the same sampling threshold, so a sketch grows with its text, the sketch of a union
is the union of the sketches, and a paragraph's containment in a book or an entire corpus can be
estimated. Fixed-size sketches have none of these properties. Everything here runs in the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_min,
    array_union,
    coalesce,
    concat,
    conv,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    xxhash64,
)

from candlewright.functions.columns import ColumnOrName, to_column
from candlewright.llm.execution import materialize
from candlewright.llm.expressions import indices, let, words

_HASH_RANGE = 2**63


@dataclass(frozen=True)
class Sketcher:
    """Builds and compares sketches. Only sketches built with the same settings are compatible.

    A sketch is a sorted array of hashes. If a short text has no hash below the threshold, its
    minimum hash is kept instead, so that different short texts remain distinguishable.
    """

    fraction: float = 1 / 8
    shingle_words: int = 5

    def __post_init__(self):
        if not 0 < self.fraction <= 1 or self.shingle_words < 1:
            raise ValueError(
                "fraction must be in (0, 1] and a shingle needs at least one word"
            )

    def sketch(self, text: ColumnOrName) -> Column:
        """Compute the sketch of a full text of any length, ignoring case and spacing.

        A text shorter than ``shingle_words`` forms a single shingle. Null and blank texts produce
        an empty sketch. Identical texts produce identical sketches.
        """

        def hash_shingles(tokens: Column) -> Column:
            count = size(tokens)
            starts = indices(
                greatest(count - self.shingle_words + 1, least(count, lit(1)))
            )
            return transform(
                starts,
                lambda i: shiftrightunsigned(
                    xxhash64(F.slice(tokens, i + 1, self.shingle_words)), 1
                ),
            )

        word_hashes = transform(
            words(lower(to_column(text))), lambda word: xxhash64(word)
        )
        return let(let(word_hashes, hash_shingles), self._retained)

    def merge(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Merge two sketches into the sketch of the union of their texts' shingles."""
        return let(concat(left, right), self._retained)

    def containment(self, query: ColumnOrName, reference: ColumnOrName) -> Column:
        """Estimate the fraction of ``query`` shingles in ``reference``; null if none is sampled."""
        sampled = self._sampled(to_column(query))
        return try_divide(size(array_intersect(sampled, reference)), size(sampled))

    def merge_all(self, documents: DataFrame) -> DataFrame:
        """Build a single sketch over all ``text`` values, with one ``hash`` per row."""
        hashes = explode(self._sampled(self.sketch("text")))
        return documents.select(hashes.alias("hash")).distinct()

    def contained_in(self, documents: DataFrame, corpus_sketch: DataFrame) -> DataFrame:
        """Estimate the ``containment`` of each ``doc_id`` in a sketch from :meth:`merge_all`.

        Rows with the same id, including null, are treated as one document. Containment is null
        if no shingle was sampled. Other columns are ignored.
        """
        hashes = explode_outer(self._sampled(self.sketch("text")))
        lookup = materialize(
            corpus_sketch.select("hash", lit(True).alias("known")).distinct()
        )
        return (
            documents.select("doc_id", hashes.alias("hash"))
            .join(lookup, "hash", "left")
            .groupBy("doc_id")
            .agg(try_divide(F.count("known"), F.count("hash")).alias("containment"))
        )

    def _sampled(self, hashes: Column) -> Column:
        max_hash = int(self.fraction * _HASH_RANGE) - 1
        return F.filter(hashes, lambda value: value <= max_hash)

    def _retained(self, hashes: Column) -> Column:
        min_hash = array_compact(array(array_min(hashes)))
        return sort_array(array_union(self._sampled(hashes), min_hash))


def with_sketch(documents: DataFrame, sketcher: Sketcher = Sketcher()) -> DataFrame:
    """Add a ``sketch`` column computed from ``text``, replacing any existing one.

    No rows are compared or shuffled: duplicates are preserved and empty input gives empty output.
    """
    return documents.withColumn("sketch", sketcher.sketch("text"))


def estimate_jaccard(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches; 1 if both are empty."""
    intersection = size(array_intersect(left, right))
    union = size(array_union(left, right))
    return coalesce(try_divide(intersection, union), lit(1.0))


def sketch_to_hex(sketch: ColumnOrName) -> Column:
    """Serialize a sketch as 16 lowercase hexadecimal digits per hash."""
    return lower(array_join(transform(sketch, lambda h: lpad(F.hex(h), 16, "0")), ""))


def sketch_from_hex(fingerprint: ColumnOrName) -> Column:
    """Parse a sketch serialized by :func:`sketch_to_hex`."""
    hex_hashes = regexp_extract_all(fingerprint, lit(".{16}"), 0)
    return transform(hex_hashes, lambda value: conv(value, 16, 10).cast("long"))
