"""Mix sources to target weights by pivotal dependent rounding.

Every document gets a number of copies whose expectation is its source's target divided by the
source's size.  The whole part is certain.  The fractional parts are rounded in pairs: word mass
moves at random from one document to the other until one of them has a whole number of copies,
and the other goes on.  A pair keeps its sum of words, so a source ends within one document of
its target, while each document keeps its expected share.

The pairs form a reduction tree: groups of about ``GROUP`` documents of one source each leave
one fractional document, those are grouped again, until each source has one left, which a last
draw settles.  No group grows with the data.  All draws are hashes of the rows, so reruns agree.

The last draw of a source leaves a difference of up to that document's words, much of the target if
the source is small and the document long.  The other documents of the source's last group make up
for it: from the longest to the shortest, each changes its rounding if that brings the source nearer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from distsim.session import SavedStages

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
GROUP = 64
NEARLY_WHOLE = 1e-9

ITEM = "struct<chance:bigint,row_no:bigint,size:bigint,part:double,draw:double>"
DONE = "array<struct<size:bigint,chance:bigint,row_no:bigint,extra:bigint>>"


def word_count(text: Column) -> Column:
    """Number of words; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """Per source: source_size and target, in words.

    Sources in code point order, null last, take ``weights`` in turn and share the total size.
    A target stops at ``MOST_COPIES`` times its source's size; the rest is shared again by weight.
    The sources that stop are those with the least size per weight, so one ordered pass over
    the table of sources finds them all.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")))
    cap = F.lit(MOST_COPIES) * F.col("source_size")
    everything = Window.partitionBy()
    scarce = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = scarce.rowsBetween(Window.unboundedPreceding, -1)
    shares = (
        weighted.withColumn("cap", cap.cast("double"))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("open_weight", F.sum("weight").over(scarce.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.col("left") / F.col("open_weight"))
        .withColumn("place", F.row_number().over(scarce))
        .withColumn("place", F.when(F.col("cap") >= F.col("weight") * F.col("level"), F.col("place")))
        .withColumn("level", F.min_by("level", "place").over(everything))
    )
    target = F.least(F.col("cap"), F.col("weight") * F.col("level"))
    return shares.select("source", "source_size", F.coalesce(target, F.lit(0.0)).alias("target"))


def _item(old: Column, part: Column) -> Column:
    inside = F.greatest(F.lit(0.0), F.least(F.lit(1.0), part))
    return F.struct(old["chance"], old["row_no"], old["size"], inside, old["draw"]).cast(ITEM)


def _meet(state: Column, new: Column) -> Column:
    """Move words between the open document and ``new`` until one has a whole number of copies."""
    held, size, new_size = state["open"], state["open"]["size"], new["size"]
    up = F.least((1 - held["part"]) * size, new["part"] * new_size)
    down = F.least(held["part"] * size, (1 - new["part"]) * new_size)
    moved = F.when(new["draw"] * (up + down) < down, up).otherwise(-down)
    first, second = held["part"] + moved / size, new["part"] - moved / new_size
    first_whole = F.abs(first - F.round(first)) <= F.abs(second - F.round(second))
    names = ("size", "chance", "row_no")
    closed = F.when(first_whole, F.struct(*(held[n] for n in names), F.round(first))).otherwise(
        F.struct(*(new[n] for n in names), F.round(second)))
    return F.struct(
        F.concat(state["done"], F.array(closed).cast(DONE)).alias("done"),
        F.when(first_whole, _item(new, second)).otherwise(_item(held, first)).alias("open"),
    )


def _last_draw(chance: Column, part: Column) -> Column:
    return F.pmod(F.xxhash64(chance, F.lit("last")), F.lit(2**53)) / F.lit(float(2**53)) < part


def _balance(state: Column) -> Column:
    """Settle a source's last open document, and let the others of its group make up for the difference."""
    last = state["open"]
    part = F.when(_last_draw(last["chance"], last["part"]), 1.0).otherwise(0.0)

    def change(found: Column, doc: Column) -> Column:
        missing = found["missing"] - F.when(doc["extra"] == 0, doc["size"]).otherwise(-doc["size"])
        nearer = F.abs(missing) < F.abs(found["missing"])
        extra = F.when(nearer, 1 - doc["extra"]).otherwise(doc["extra"])
        closed = F.array(F.struct(doc["size"], doc["chance"], doc["row_no"], extra)).cast(DONE)
        return F.struct(F.when(nearer, missing).otherwise(found["missing"]).alias("missing"), F.concat(found["done"], closed).alias("done"))

    start = F.struct(((last["part"] - part) * last["size"]).alias("missing"), F.array().cast(DONE).alias("done"))
    done = F.aggregate(F.reverse(F.array_sort(state["done"])), start, change)["done"]
    return F.struct(done.alias("done"), _item(last, part).alias("open"))


def _settle_groups(parts: DataFrame, level: int, groups: Column) -> DataFrame:
    """Round each group of one source's fractional documents down to one that stays open."""
    draw = F.pmod(F.xxhash64("chance", F.lit(level), F.lit("draw")), F.lit(2**53)) / F.lit(float(2**53))
    start = F.struct(F.array().cast(DONE).alias("done"), F.element_at("items", 1).alias("open"))
    only_group = (F.col("n_parts") <= GROUP ** (level + 1)) & (F.col("n_parts") > (GROUP**level if level else 0))
    met = F.aggregate(F.slice("items", F.lit(2), F.size("items")), start, _meet)
    return (
        parts.withColumn("group", F.pmod(F.xxhash64("chance", F.lit(level)), groups))
        .groupBy("source", "n_parts", "group")
        .agg(F.sort_array(F.collect_list(F.struct("chance", "row_no", "size", "part", draw.alias("draw")).cast(ITEM))).alias("items"))
        .select("source", "n_parts", F.transform(F.array(met), lambda s: F.when(only_group, _balance(s)).otherwise(s))[0].alias("state"))
        .select("source", "n_parts", "state.*")
    )


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
) -> DataFrame:
    """Per row of ``docs``: id, source, size, source_size, target, copies and taken (copies times size).

    Null or empty text has size 0: it takes no part in the rounding and gets the whole copies that
    every document of its source gets.  A null source is a source of its own.  Repeated rows are
    mixed one by one.  Other columns are ignored; an empty table gives an empty result.
    """
    stages = SavedStages(docs.sparkSession, "source_mix")
    sized = stages.save("sized", docs.select(
        F.monotonically_increasing_id().alias("row_no"), F.col(id_col).alias("id"),
        F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
    ))
    return _mix(sized, stages, weights).withColumnRenamed("id", id_col)


def _mix(sized: DataFrame, stages: SavedStages, weights: tuple[float, ...]) -> DataFrame:
    targets = stages.save("targets", source_targets(sized, weights))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    same_source = F.col("s.source").eqNullSafe(F.col("t.source"))
    shared = stages.save("shared", sized.alias("s").join(targets.alias("t"), same_source).select(
        "s.*", "source_size", "target", F.floor(rate + NEARLY_WHOLE).alias("whole"),
        F.greatest(rate - F.floor(rate + NEARLY_WHOLE), F.lit(0.0)).alias("part"),
    ))
    # Rows without an id draw by their place, so that they spread over groups too.
    chance = F.xxhash64(F.coalesce(F.col("id").cast("string"), F.concat(F.lit("row "), F.col("row_no"))), "size")
    open_rows = shared.where(F.col("part") > NEARLY_WHOLE).where("size > 0")
    counts = stages.save("counts", open_rows.groupBy("source").agg(F.count("*").alias("n_parts")))
    parts = open_rows.alias("s").join(counts.alias("t"), same_source).select(
        "s.source", "n_parts", chance.alias("chance"), "row_no", "size", "part"
    )
    most = counts.agg(F.max("n_parts")).first()[0] or 0
    rounded, level = [], 0
    while most > 1:
        groups = F.greatest(F.lit(1), F.ceil(F.col("n_parts") / float(GROUP ** (level + 1))))
        settled = stages.save(f"level{level}", _settle_groups(parts, level, groups))
        rounded.append(settled.select(F.explode("done").alias("done")).select("done.row_no", "done.extra"))
        parts = settled.select("source", "n_parts", "open.*").drop("draw")
        most, level = -(-most // GROUP), level + 1
    extra = parts.select("row_no", _last_draw(F.col("chance"), F.col("part")).cast("long").alias("extra"))
    for done in rounded:
        extra = extra.unionByName(done)
    copies = (F.col("whole") + F.coalesce("extra", F.lit(0))).cast("long")
    return shared.join(extra, "row_no", "left").select(
        "row_no", "id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def repeat_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
) -> DataFrame:
    """The mixed corpus itself: each row of ``docs`` as often as the mix takes it, with all its columns."""
    stages = SavedStages(docs.sparkSession, "source_mix")
    numbered = stages.save("documents", docs.select(
        F.monotonically_increasing_id().alias("row_no"), F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc")
    ))
    field = F.col("doc").getField
    sized = stages.save("sized", numbered.select(
        "row_no", field(id_col).alias("id"), field(source_col).alias("source"), word_count(field(text_col)).alias("size")
    ))
    taken = _mix(sized, stages, weights).where("copies > 0").select("row_no", "copies")
    return (
        numbered.join(taken, "row_no")
        .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .select("doc.*")
    )
