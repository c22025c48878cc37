"""Conversations rebuilt from the passages that replies quote.

A reply quotes what it answers with leading ``>`` marks, one per level.  Each
message is split into its own text and the quoted text of every level.  Of each the
whole, the paragraphs and the lines are normalised and hashed, so that trimmed quotes
and quotes answered point by point are found as well.  A quoted piece comes from the
nearest earlier message of the thread that has the same piece of its own.  The message
with the longest piece quoted at the first level is the parent.  Following parents
gives every message its place in the reply order, and the quotes are left out of the
result.

The search is one ordered pass over the pieces of each thread, hash and block of
positions, so a thread with a third of all messages spreads over all tasks, and
repeated texts do not multiply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidsift.llm.steps import save_step

MARKS = r"^((?:>[ \t]?)*)"
BLOCK = 4096  # positions of a thread that are searched and numbered together


def _passages(text: Column) -> Column:
    """The lines of a text as structs of quote level and content."""

    def parse(line: Column) -> Column:
        marks = F.regexp_extract(line, MARKS, 1)
        content = F.substring(line, F.length(marks) + 1, F.length(line))
        return F.struct(F.length(F.replace(F.replace(marks, F.lit(" ")), F.lit("\t"))).alias("level"), content.alias("content"))

    return F.transform(F.split(text, "\n"), parse)


def _at_level(lines: Column, level: Column) -> Column:
    chosen = F.filter(lines, lambda line: line["level"] == level)
    return F.array_join(F.transform(chosen, lambda line: line["content"]), "\n")


def _pieces(lines: Column, level: Column) -> Column:
    """Hash and length of the whole text at a level, of its paragraphs and of its lines.

    Paragraphs end at blank lines and at lines of another level.
    """
    spaced = F.array_join(F.transform(lines, lambda line: F.when(line["level"] == level, line["content"]).otherwise("")), "\n")
    whole = F.btrim(_at_level(lines, level), F.lit("\n"))
    parts = F.concat(F.array(whole), F.split(F.btrim(spaced, F.lit("\n")), r"\n(?:[ \t\r]*\n)+"), F.split(whole, "\n"))
    plain = F.transform(F.array_distinct(parts), lambda part: F.trim(F.regexp_replace(F.lower(part), r"\s+", " ")))
    filled = F.filter(plain, lambda part: part != "")
    return F.array_distinct(F.transform(filled, lambda part: F.struct(F.xxhash64(part).alias("hash"), F.length(part).alias("size"))))


def link_quotations(messages: DataFrame) -> DataFrame:
    """Messages without their quotes, each with the message it replies to.

    ``messages`` has ``thread_id``, ``position`` (rising with time), ``role`` and
    ``text``.  Returns ``thread_id``, ``position``, ``role``, ``text`` (own lines
    only), ``n_quotes`` (quote levels), ``n_linked`` (levels found in the thread),
    ``parent`` (null without one), ``root`` and ``depth``.  Ordering by ``root``,
    ``depth`` and ``position`` puts every message after the one it answers.

    A quote links to the nearest message before the reply that has its text, or a
    paragraph or line of it, or to none.  Null and empty texts quote nothing and are never quoted; rows with a
    null thread or position are kept unlinked; rows that repeat a position share
    their links.  Other columns are ignored, and an empty table gives no rows.
    """
    parsed = messages.select("thread_id", "position", "role", _passages(F.coalesce("text", F.lit(""))).alias("lines"))
    levels = F.array_distinct(F.filter(F.transform("lines", lambda line: line["level"]), lambda level: level > 0))
    quotes = F.transform(levels, lambda level: F.struct(
        level.alias("level"), _pieces(F.col("lines"), level).alias("pieces")))
    own = _at_level(F.col("lines"), F.lit(0))
    split = save_step(
        parsed.select(
            "thread_id",
            "position",
            "role",
            F.btrim(own, F.lit("\n")).alias("text"),
            quotes.alias("quotes"),
            _pieces(F.col("lines"), F.lit(0)).alias("pieces"),
        ),
        "split-messages",
    )
    placed = split.filter("thread_id is not null and position is not null")
    own = placed.select("thread_id", "position", F.lit(0).alias("level"), F.inline("pieces"))
    quoted = placed.select("thread_id", "position", F.inline("quotes")).select("thread_id", "position", "level", F.inline("pieces"))
    links = (
        _with_originals(own, quoted)
        .groupBy("thread_id", "position")
        .agg(
            F.countDistinct("level").alias("n_linked"),
            F.max(F.when(F.col("level") == 1, F.struct("size", "original")))["original"].alias("parent"),
        )
    )
    places = _places(save_step(links, "quotation-links"))
    return split.join(places, ["thread_id", "position"], "left").select(
        "thread_id",
        "position",
        "role",
        "text",
        F.size("quotes").cast("long").alias("n_quotes"),
        F.coalesce("n_linked", F.lit(0)).alias("n_linked"),
        "parent",
        F.coalesce("root", "position").alias("root"),
        F.coalesce("depth", F.lit(0)).cast("long").alias("depth"),
    )


def _with_originals(own: DataFrame, quoted: DataFrame) -> DataFrame:
    """The pieces ``quoted`` that an earlier message has, with the position of the nearest one as ``original``."""
    block = F.floor(F.col("position") / BLOCK)
    nearer = Window.partitionBy("thread_id", "hash", "block").orderBy("position").rangeBetween(Window.unboundedPreceding, -1)
    original = F.max(F.when(F.col("level") == 0, F.col("position"))).over(nearer)
    searched = own.union(quoted).withColumn("block", block).withColumn("original", original).filter("level > 0")
    searched = save_step(searched, "quoted-pieces")
    # What the block of the reply lacks may stand in an earlier block.
    far = searched.filter("original is null").drop("original")
    wanted = far.select("thread_id", "hash", "block", F.lit(None).cast("long").alias("newest")).distinct()
    newest = own.withColumn("block", block).groupBy("thread_id", "hash", "block").agg(F.max("position").cast("long").alias("newest"))
    before = Window.partitionBy("thread_id", "hash").orderBy("block").rangeBetween(Window.unboundedPreceding, -1)
    earlier = wanted.union(newest).withColumn("original", F.max("newest").over(before)).filter("newest is null and original is not null")
    found = far.join(earlier.drop("newest"), ["thread_id", "hash", "block"])
    return searched.filter("original is not null").unionByName(found)


def _places(links: DataFrame) -> DataFrame:
    """``links`` with the root and depth of each reply.

    Most replies answer the message just before them.  Such runs are numbered with
    one window over blocks of positions, so that a long thread spreads over many
    tasks, and only the first reply of each run is then followed upwards.
    """
    block = Window.partitionBy("thread_id", F.floor(F.col("position") / BLOCK)).orderBy("position")
    opens = ~F.col("parent").eqNullSafe(F.lag("position").over(block)) | F.col("parent").isNull()
    numbered = links.withColumn("opens", opens).withColumn("number", F.row_number().over(block))
    first = F.max(F.when(F.col("opens"), F.struct("position", "number"))).over(block)
    runs = save_step(
        numbered.withColumn("first", first).select(
            *links.columns, "opens", F.col("first.position").alias("head"), (F.col("number") - F.col("first.number")).alias("step")
        ),
        "reply-runs",
    )
    answered = runs.select("thread_id", F.col("position").alias("parent"), F.col("head").alias("above"), F.col("step").alias("before"))
    heads = runs.filter("opens").select("thread_id", "head", "parent").join(answered, ["thread_id", "parent"], "left")
    tops = _follow(heads.select(
        "thread_id",
        "head",
        F.coalesce("above", "parent", "head").alias("root"),
        F.when(F.col("parent").isNull(), 0).otherwise(F.coalesce("before", F.lit(0)) + 1).cast("long").alias("depth"),
    ))
    return runs.join(tops, ["thread_id", "head"]).select(*links.columns, "root", (F.col("depth") + F.col("step")).alias("depth"))


def _follow(ahead: DataFrame) -> DataFrame:
    """Move ``root`` up to the top of each thread of replies, doubling the distance looked back in every round."""
    while True:
        above = ahead.select(
            "thread_id", F.col("head").alias("root"), F.col("root").alias("higher"), F.col("depth").alias("more")
        ).filter("more > 0")
        ahead = save_step(
            ahead.join(above, ["thread_id", "root"], "left").select(
                "thread_id",
                "head",
                F.coalesce("higher", "root").alias("root"),
                (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                F.col("higher").isNotNull().alias("moved"),
            ),
            "reply-places",
        )
        if not ahead.filter("moved").head(1):
            return ahead.drop("moved")
