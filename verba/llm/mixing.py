"""Mix document sources to target weights with a low-discrepancy schedule."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verba.llm.row_ids import ROW_ID, by_row_id, with_row_ids
from verba.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHT_CYCLE = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCK_WORDS = 4096
SLICE_DOCUMENTS = 10_000


def source_sizes(sized: DataFrame) -> DataFrame:
    """Words per source, its documents, and its rank by code point, null last."""
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return totals.withColumn("place", F.row_number().over(order) - 1)


def source_targets(sizes: DataFrame, weights=WEIGHT_CYCLE, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Share all words among sources by weight, none above `max_repeats` times its own size.

    What a full source cannot take goes to the others by weight. Sources
    fill up in the order of size over weight, so one running sum over that
    order finds which are full: with the smaller ratios capped, the others
    share what is left at one common rate. Returns `target` (double) beside
    the columns of `sizes`. One row per source takes part.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rows = sizes.withColumn("weight", F.get(cycle, F.col("place") % len(weights))).withColumn(
        "cap", F.col("source_size") * F.lit(float(max_repeats))
    )
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rate = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / F.sum(
        "weight"
    ).over(onward)
    rows = rows.withColumn("rate", rate).withColumn("open", F.col("rate") * F.col("weight") < F.col("cap"))
    common = F.min(F.when(F.col("open"), F.struct(F.col("cap") / F.col("weight"), "place", "rate"))).over(everything)
    target = F.least(F.col("cap"), F.coalesce(common["rate"] * F.col("weight"), F.col("cap")))
    return rows.withColumn("target", target).drop("weight", "cap", "rate", "open")


def slots_before(slot: Column, point: Column, end: Column, bits: int) -> Column:
    """How many slots below `slot` have a point below `end`.

    The smaller slots fall into one run for each binary 1 of `slot`: equal
    above that digit, 0 at it and free below. The points of a run are evenly
    spaced, so they are counted by a division and no slots are sorted.
    """
    runs = []
    for digit in range(bits):
        first = point.bitwiseAND(F.lit((1 << (bits - 1 - digit)) - 1))
        below = F.shiftright(end - first + F.lit((1 << (bits - digit)) - 1), bits - digit)
        runs.append(F.shiftright(slot, digit).bitwiseAND(F.lit(1)) * below)
    return reduce(lambda a, b: a + b, runs)


def block_schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The order in which the mix reads its blocks: `slot, source_place, first_word, last_word`.

    The number of slots is the power of two that makes blocks about
    `block_words` long. Slot i gets the van der Corput point of i (its binary
    digits reversed behind the point), and the cumulative shares of the
    sources turn the point into a source. Every stretch of the schedule
    therefore holds the sources close to their shares. A source's slots are
    ranked in reading order; the ranks cut its target into equally long runs
    of words `[first_word, last_word)`, counted through its shuffled
    documents and beginning again after the last.
    """
    spark = targets.sparkSession
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    bits = max(4, int(total / block_words).bit_length())
    slots = 1 << bits
    order = Window.orderBy("place")
    upto = F.sum("target").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    edge = F.round(upto / F.lit(total or 1.0) * slots).cast("long")
    ranges = (
        targets.where("target > 0")
        .select("place", "target", edge.alias("end_point"))
        .withColumn("start_point", F.lag("end_point", 1, 0).over(order))
        .withColumn("quota", F.col("end_point") - F.col("start_point"))
    )
    reverse = F.conv(F.reverse(F.lpad(F.bin("slot"), bits, "0")), 2, 10).cast("long")
    points = spark.range(slots).select(F.col("id").alias("slot")).withColumn("point", reverse)
    # Sources too small for one slot still get their words: they read one block at the end.
    small = ranges.where("quota = 0").select(
        (F.lit(slots) + F.col("place")).alias("slot"), "place", "target", F.lit(1).cast("long").alias("quota"), F.lit(0).cast("long").alias("rank")
    )
    # Sources lie in point order, so the slots of one source are a run of points.
    starts = ranges.where("quota > 0").select(F.explode(F.sequence("start_point", F.col("end_point") - 1)).alias("point"), "place", "target", "quota", "start_point")
    before = lambda end: slots_before(F.col("slot"), F.col("point"), end, bits)
    rank = before(F.col("start_point") + F.col("quota")) - before(F.col("start_point"))
    drawn = points.join(starts, "point").select("slot", "place", "target", "quota", rank.alias("rank"))
    bound = lambda r: F.floor(F.round("target") * r / F.col("quota"))
    return drawn.union(small.select(drawn.columns)).select(
        "slot", F.col("place").alias("source_place"), bound(F.col("rank")).alias("first_word"), bound(F.col("rank") + 1).alias("last_word")
    )


def place_documents(sized: DataFrame, sizes: DataFrame) -> DataFrame:
    """Shuffle each source's documents and lay them end to end, as `first_word` and `last_word`.

    `slice` and `number` tell documents apart that agree in all else.
    The order is that of a hash of the document id. A running sum over a
    source would put a large source in one task, so documents fall into
    slices by that hash: slices are summed first, and each document adds the
    slices before it to a running sum within its own.
    """
    documents = sizes.agg(F.sum("documents")).first()[0] or 0
    slices = 1 + documents // SLICE_DOCUMENTS
    shuffled = F.xxhash64(F.lit("shuffle"), "doc_id")
    totals = sizes.select(F.col("source").alias("name"), "place", "source_size", "target")
    rows = sized.join(totals, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    rows = rows.withColumn("order", shuffled).withColumn("slice", F.pmod("order", F.lit(slices)))
    before = Window.partitionBy("place").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy("place", "slice")
        .agg(F.sum("size").alias("words"))
        .select("place", "slice", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy("place", "slice").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.join(offsets, ["place", "slice"])
        .withColumn("last_word", F.col("offset") + F.sum("size").over(within))
        .withColumn("first_word", F.col("last_word") - F.col("size"))
        .withColumn("number", F.count(F.lit(1)).over(within))
        .drop("order", "offset")
    )


def mix_sources(
    docs: DataFrame, weights=WEIGHT_CYCLE, max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """How many words of each document the mix takes.

    `docs` has `doc_id, text, source`; other columns are not read. Returns
    one row per row of `docs`: `doc_id, source, size` (words of the text),
    `source_size`, `target` (words the mix wants of the source) and `taken`
    (words it takes of the document, repeats counted, at most `max_repeats`
    times its size). Takings of a source add up to its target, rounded. A
    null source is a source of its own; null and blank texts have size 0 and
    nothing is taken of them; rows with one id count separately.
    """
    return scheduled_takings(docs, weights, max_repeats, block_words).select("doc_id", "source", "size", "source_size", "target", "taken")


def scheduled_takings(docs: DataFrame, weights=WEIGHT_CYCLE, max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The columns of `mix_sources`, the document's `first_word` within its source, and `starts`.

    `starts` has the `pass` and `slot` of the block in which each copy of the
    document begins, in the order of the copies.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = cut_lineage(docs.select("doc_id", "source", words.alias("size")))
    sizes = cut_lineage(source_targets(source_sizes(sized), weights, max_repeats))
    blocks = block_schedule(sizes, block_words)
    # A block that runs over the end of its source's words goes on from their start.
    size = F.col("source_size")
    runs = (
        blocks.join(sizes.select("place", "source_size"), blocks["source_place"] == F.col("place"))
        .where("last_word > first_word")
        .withColumn("pass", F.explode(F.sequence(F.floor(F.col("first_word") / size), F.floor((F.col("last_word") - 1) / size))))
        .select(
            "place",
            "slot",
            "pass",
            F.greatest(F.col("first_word") - F.col("pass") * size, F.lit(0)).alias("from"),
            F.least(F.col("last_word") - F.col("pass") * size, size).alias("to"),
        )
    )
    cells = lambda a, b: F.explode(F.sequence(F.floor(a / block_words), F.floor(F.greatest(a, b - 1) / block_words)))
    runs = runs.withColumn("cell", cells(F.col("from"), F.col("to")))
    placed = place_documents(sized, sizes).withColumn("cell", cells(F.col("first_word"), F.col("last_word")))
    start = F.greatest("from", "first_word", F.col("cell") * block_words)
    end = F.least("to", "last_word", (F.col("cell") + 1) * block_words)
    overlap = F.when(F.col("from") < F.col("to"), F.greatest(end - start, F.lit(0))).otherwise(0)
    begins = (F.col("size") > 0) & (F.col("from") <= F.col("first_word")) & (F.col("first_word") < F.col("to"))
    begins &= F.col("cell") == F.floor(F.col("first_word") / block_words)
    return (
        placed.join(runs, ["place", "cell"], "left")
        .groupBy("doc_id", "source", "size", "source_size", "target", "place", "first_word", "slice", "number")
        .agg(F.sum(overlap).cast("long").alias("taken"), F.sort_array(F.collect_list(F.when(begins, F.struct("pass", "slot")))).alias("starts"))
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents as the mix reads them, with the columns of `docs`.

    They are sorted by the schedule: each copy stands at the slot of the block
    in which it begins, so every stretch holds the sources close to their shares.
    A document taken more than once appears as often; where a source's
    target ends within a document, its last copy holds the words up to
    there. Documents of which nothing is taken are absent. Rows
    that are equal in all columns are taken alike.
    """
    rows = with_row_ids(docs)
    takings = scheduled_takings(by_row_id(rows), **options).groupBy(F.col("doc_id").alias(ROW_ID)).agg(F.first(F.struct("size", "taken", "first_word", "starts")).alias("mix"))
    columns = docs.columns
    kept = rows.join(takings.where("mix.taken > 0"), ROW_ID)
    left = F.col("mix.taken") - F.col("mix copy") * F.col("mix.size")
    # Pieces that each end with a word, so that joining them gives the text back.
    pieces = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    text = F.when(left >= F.col("mix.size"), F.col("text")).otherwise(F.array_join(F.slice(pieces, 1, left.cast("int")), ""))
    copies = kept.select("*", F.posexplode("mix.starts").alias("mix copy", "mix start"))
    # Sorted before texts are cut, since the sort reads its input twice.
    mixed = copies.orderBy("mix start.slot", "mix start.pass", "mix.first_word").withColumn("text", text)
    if "n_chars" in columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(columns)
