"""Delete runs of lines that an earlier place of the corpus already has.

Lines get numbers, and a suffix array of these numbers is built by prefix doubling: places are
ranked by their next line, then by their next two, four and so on, each time by sorting pairs
of the ranks before. Places with the same ranks form an interval of the array whose common
prefix is a repeated run. The first place of each interval keeps its lines; they are deleted at
all the others. Overlapping runs add up to the longest repeated one, down to its last short line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.llm.tables import passing_others, settle

_SPACE = r"[\x20\x09-\x0D]"
_DOC = ["doc_id", "text_hash"]


def _word_lines(text: Column, least_words: int) -> Column:
    """The lines with a word: place among them, line number, digest, and the runs that start there.

    The shortest run has ``run`` lines, the fewest from there on that have ``least_words`` words
    together. ``lasts`` has its last line and those of the runs that are longer by one, two and
    more lines, as long as the lines after the first have fewer words than that; a longer run
    is made up of this line's runs and those of the next line. Two lines are always a run if
    the first has the words alone, so that what is between them belongs to one. ``lasts`` is empty if
    the text ends before. Otherwise no such run has more than ``least_words`` lines.
    """
    numbered = F.transform(
        F.split(text, "\n"),
        lambda line, i: F.struct(
            i.alias("line"),
            F.md5(line).alias("digest"),
            F.size(F.filter(F.split(line, f"{_SPACE}+"), lambda word: word != "")).alias("words"),
        ),
    )
    lines = F.filter(numbered, lambda x: x["words"] > 0)

    def with_runs(all_lines: Column) -> Column:
        def each(line: Column, i: Column) -> Column:
            def longer(a: Column, x: Column) -> Column:
                words, short = a["words"] + x["words"], a["words"] < least_words
                second = a["words"] == line["words"]
                ends = (words >= least_words) & (short | second | (words - line["words"] < least_words))
                return F.struct(
                    words.alias("words"),
                    (a["run"] + short.cast("int")).alias("run"),
                    F.when(ends, F.array_append(a["lasts"], x["line"])).otherwise(a["lasts"]).alias("lasts"),
                )

            none = F.struct(F.lit(0).alias("words"), F.lit(0).alias("run"), F.array().cast("array<int>").alias("lasts"))
            runs = F.aggregate(F.slice(all_lines, i + 1, max(2, least_words)), none, longer)
            return F.struct(
                i.alias("place"), line["line"].alias("line"), line["digest"].alias("digest"),
                F.struct(runs["run"].alias("run"), runs["lasts"].alias("lasts")).alias("runs"),
            )

        return F.transform(all_lines, each)

    # The one-element array gives the lines a name, so that they are made only once.
    return F.transform(F.array(lines), with_runs)[0]


def _ranked(keys: DataFrame, order: list[str]) -> DataFrame:
    """Give the rows increasing numbers in sorted order."""
    return settle(keys.orderBy(*order).withColumn("rank", F.monotonically_increasing_id()))


def repeated_runs(docs: DataFrame, least_words: int = 10) -> DataFrame:
    """Later copies of runs of lines: ``doc_id``, ``text_hash``, first and last line number."""
    text = F.coalesce("text", F.lit(""))
    lines = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.explode(_word_lines(text, least_words)).alias("l"))
    lines = settle(
        lines.select(
            *_DOC, "l.place", "l.line", F.unhex("l.digest").alias("digest"), "l.runs.run", "l.runs.lasts"
        )
    )
    numbers = _ranked(lines.groupBy("digest").count().where("count > 1").drop("count"), ["digest"])
    places = settle(lines.join(numbers, "digest").drop("digest").distinct())

    windows, length = None, 1
    while True:
        # Runs of length to 2 * length - 1 lines are told apart by the ranks at both their ends.
        ends = places.select(*[F.col(c).alias(f"_{c}") for c in _DOC], F.col("place").alias("_place"), F.col("rank").alias("end_rank"))
        same_text = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash"))
        own = places.select(*_DOC, "place", "line", "rank", "run", F.posexplode("lasts").alias("more", "last"))
        own = own.withColumn("run", F.col("run") + F.col("more")).where((F.col("run") >= length) & (F.col("run") < 2 * length))
        found = own.join(ends, same_text & (F.col("_place") == F.col("place") + F.col("run") - length))
        found = found.select(*_DOC, "place", "line", "last", "run", "rank", "end_rank")
        windows = found if windows is None else windows.union(found)
        if 2 * length > max(2, least_words):
            break
        pairs = places.join(ends, same_text & (F.col("_place") == F.col("place") + length))
        pairs = settle(pairs.select(*_DOC, "place", "line", "run", "lasts", F.col("rank").alias("head"), F.col("end_rank").alias("tail")))
        longer = _ranked(pairs.groupBy("head", "tail").count().where("count > 1").drop("count"), ["head", "tail"])
        places = settle(pairs.join(longer, ["head", "tail"]).drop("head", "tail"))
        length *= 2

    windows = settle(windows)
    interval, at = ["run", "rank", "end_rank"], F.struct(*_DOC, "place")
    first = settle(windows.groupBy(*interval).agg(F.min(at).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    return windows.join(first, interval).where(~at.eqNullSafe(F.col("first"))).select(*_DOC, "line", "last")


@passing_others("doc_id", "text")
def delete_repeated_lines(docs: DataFrame, least_words: int = 10) -> DataFrame:
    """``docs`` (doc_id, text) without later copies of line runs of ``least_words`` words or more.

    Adds ``deleted_lines`` (int). Copies are later by doc_id, then by their place in the text; the
    order of rows does not matter. Lines without a word neither make nor break a run and go with
    one around them. Rows that agree in doc_id and text are one document, so neither is a copy
    of the other. NULL and empty texts stay as they are; a text may become empty.
    """
    runs = repeated_runs(docs, least_words)
    in_text = Window.partitionBy(*_DOC).orderBy("line", "last")
    before = F.coalesce(F.max("last").over(in_text.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    pieces = runs.distinct().withColumn("before", before).groupBy(*_DOC).agg(
        F.sort_array(
            F.collect_list(F.when(F.col("line") > F.col("before") + 1, F.struct((F.col("before") + 1).alias("start"), F.col("line").alias("stop"))))
        ).alias("pieces"),
        F.sum(F.greatest(F.lit(0), F.col("last") - F.greatest("before", F.col("line") - 1))).cast("int").alias("gone"),
        F.max("last").alias("end"),
    )
    pieces = pieces.withColumnsRenamed({"doc_id": "_doc_id", "text_hash": "_text_hash"})
    hashed = docs.withColumn("_hash", F.xxhash64(F.coalesce("text", F.lit(""))))
    joined = hashed.join(pieces, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("_hash") == F.col("_text_hash")), "left")

    def rest(lines: Column) -> Column:
        kept = F.flatten(F.transform("pieces", lambda p: F.slice(lines, p["start"] + 1, p["stop"] - p["start"])))
        after = F.slice(lines, F.col("end") + 2, F.size(lines))
        return F.array_join(F.concat(kept, after), "\n")

    text = F.when(F.col("end").isNull(), F.col("text")).otherwise(F.transform(F.array(F.split("text", "\n")), rest)[0])
    others = [text.alias(c) if c == "text" else F.col(c) for c in docs.columns if c != "deleted_lines"]
    return joined.select(*others, F.coalesce("gone", F.lit(0)).alias("deleted_lines"))
