"""Bounded training samples from labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapmart.sources.tables import stage

#: A fifth of all documents is held out from every model.
FOLDS = 5
#: Length of the pieces that are drawn from a long text.
PIECE_CHARS = 1024
#: Pieces that a long text gives to a training sample, unless told otherwise.
PIECES = 64


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether the CRC-32 of the id as text falls into the held-out fold; a null id does."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % FOLDS == 0


def spread_pieces(text: str, pieces: int) -> Column:
    """The text, or of a longer one ``pieces`` pieces at equal distances from its start to its end."""
    last = F.length(text) - PIECE_CHARS
    drawn = F.transform(F.sequence(F.lit(0), F.lit(pieces - 1)), lambda k: F.substring(
        F.col(text), (F.floor(k * last / max(1, pieces - 1)) + 1).cast("int"), F.lit(PIECE_CHARS)))
    return F.when(F.length(text) > pieces * PIECE_CHARS, F.array_join(drawn, " ")).otherwise(F.col(text))


def training_texts(docs: DataFrame, labels: DataFrame, per_label: int, pieces: int = PIECES) -> list[tuple[str, object]]:
    """At most ``per_label`` texts for each value of ``label`` in ``labels`` (``doc_id``, ``label``).

    Documents are taken by the hash of their id, from outside the held-out fold.
    An id gives one text to each of its labels, however often it is repeated; when
    ``docs`` has a ``label`` too, that text comes from a row with the same label.
    Of a text longer than ``pieces`` times ``PIECE_CHARS`` it gives so many pieces,
    spread over the whole length.
    """
    known = labels.where(F.col("label").isNotNull() & ~held_out()).select("doc_id", "label")
    # A share that leaves at least twice as many ids as needed keeps the ranking small at any size.
    # Stored, so that Spark knows its size and need not deal all labels out to join it.
    share = stage(known.groupBy("label").agg((F.lit(2.0 * per_label + 20) / F.approx_count_distinct("doc_id")).alias("share")),
                  "label-shares")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    drawn = known.join(share, "label").where(draw < F.col("share")).select("doc_id", "label").distinct()
    order = Window.partitionBy("label").orderBy(draw, "doc_id")
    chosen = drawn.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_label).drop("rank")
    on = [c for c in chosen.columns if c in docs.columns]
    # The broadcast has per_label ids for each label at most.
    texts = docs.where(F.col("text") != "").select(*on, "text").join(F.broadcast(chosen), on)
    rows = texts.select("doc_id", "label", spread_pieces("text", pieces).alias("text"))
    return sorted((r["text"], r["label"]) for r in rows.groupBy("doc_id", "label").agg(F.min("text").alias("text")).collect())
