"""Find benchmark questions in documents, also when their numbers, names or units were changed.

Windows of eight lower-cased words (all words of a shorter question) are joined
by hash.  Windows that differ in values are found by their templates, in which
numbers, names and units are typed placeholders.  Such windows that match at the
same shift form one alignment, and an alignment only counts if its placeholders
are consistent: a value of the question always stands for the same value in the
document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from votetrail.llm.budget_thresholds import writer
from votetrail.session import shared_dir

WINDOW = 8
NUMBER, NAME, UNIT = "\u0001", "\u0002", "\u0003"
UNITS = ("percent|dollars?|euros?|cents?|kg|g|mg|km|cm|mm|m|miles?|feet|inch(?:es)?|litres?|liters?|ml|l|hours?|minutes?|seconds?|"
         "days?|weeks?|months?|years?|kilograms?|grams?|kilomet(?:er|re)s?|met(?:er|re)s?|pounds?|ounces?|degrees?")


def split_words(text: Column, marks: bool) -> Column:
    """Lower-cased words, on request with a mark in front of numbers, names and units; the words are the same either way.

    A name is a capitalised word inside a sentence, a unit a unit word after a number.
    """
    plain = text.cast("string")
    if marks:
        plain = F.translate(plain, NUMBER + NAME + UNIT, "   ")
    numbers = F.regexp_replace(plain, "(?<=[0-9])[.,](?=[0-9])", "")
    if marks:
        numbers = F.regexp_replace(numbers, rf"(?<=[0-9]) ?\b({UNITS})\b", f" {UNIT}$1")
        numbers = F.regexp_replace(numbers, r"(?<![\p{L}0-9])([0-9]+)", f"{NUMBER}$1")
    words = F.when(plain.rlike("[0-9]"), numbers).otherwise(plain)
    if marks:
        words = F.regexp_replace(words, r" (?<=[\p{Ll}\x01-\x030-9],? )(\p{Lu}\p{Ll}+)", f" {NAME}$1")
    between = r"\x00\x04-/" if marks else r"\x00-/"
    return F.filter(F.split(F.lower(words), rf"[{between}:-@\[-`{{-\xBF\u2000-\u206F]+"), lambda w: w != "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def is_slot(word: Column) -> Column:
    return word < F.lit("\x04")


def window_hashes(words: Column, width: int) -> Column:
    """Hash of every ``width`` words in a row, from the words' own hashes."""
    if width == WINDOW:
        pairs = F.transform(words, lambda x, i: F.xxhash64(x, F.get(words, i + 1)))
        rolled = let(pairs, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(2, WINDOW, 2)])))
    else:
        rolled = F.transform(words, lambda x, i: F.xxhash64(F.lit(width), x, *[F.get(words, i + k) for k in range(1, width)]))
    return F.slice(rolled, 1, F.greatest(F.lit(0), F.size(words) - width + 1))


def of_widths(words: Column, windows, widths: list[int] | None) -> Column:
    """``windows(width)`` of all ``widths``; without them, of ``WINDOW`` or all the words if they are fewer."""
    if widths is not None:
        return windows(widths[0]) if len(widths) == 1 else F.flatten(F.array(*map(windows, widths)))
    own = windows(WINDOW)
    for width in range(1, WINDOW):
        own = F.when(F.size(words) == width, windows(width)).otherwise(own)
    return own


def literal_hashes(text: str, widths: list[int] | None = None) -> Column:
    """Hashes of the windows of plain words."""
    single = F.transform(split_words(F.col(text), False), lambda w: F.xxhash64(w))
    return let(single, lambda h: of_widths(h, lambda n: window_hashes(h, n), widths))


def template_windows(texts: DataFrame, key: str, text: str, widths: list[int] | None = None) -> DataFrame:
    """(``key``, ``at``, ``hash``, ``values``) of the windows with placeholders; ``values`` is null at ordinary words."""
    def windows(words: Column) -> Column:
        single = F.transform(words, lambda w: F.xxhash64(F.when(is_slot(w), F.substring(w, 1, 1)).otherwise(w)))
        values = F.transform(words, lambda w: F.when(is_slot(w), w))
        return let(F.struct(single.alias("h"), values.alias("v")), lambda s: of_widths(s["h"], lambda n: F.transform(
            window_hashes(s["h"], n), lambda x, i: F.struct(i.alias("at"), x.alias("hash"), F.slice(s["v"], i + 1, n).alias("values"))), widths))

    found = let(split_words(F.col(text), True), lambda w: F.when(F.exists(w, is_slot), windows(w)))
    return (texts.select(F.col(key), F.explode(found).alias("w")).select(key, "w.at", "w.hash", "w.values")
            .where(F.exists("values", lambda v: v.isNotNull())))


def common_items(docs: DataFrame, short: DataFrame, widths: list[int], least_docs: int, least_share: float) -> DataFrame:
    """Ids of the short items whose words more than ``least_docs`` rows and ``least_share`` of all rows hold."""
    held = (docs.select(F.explode(F.array_distinct(literal_hashes("text", widths))).alias("hash"))
            .join(short.select("hash").distinct(), "hash").groupBy("hash").count())
    most = max(least_docs, least_share * docs.count())
    return short.join(held.where(F.col("count") > most), "hash").select("item_id").distinct()


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.5, least_windows: int = 6,
                    least_literals: int = 4, common_docs: int = 10, common_share: float = 0.001,
                    broadcast_windows: int = 2_000_000) -> DataFrame:
    """(``doc_id``, ``item_id``, ``share``) of every document that holds a benchmark item.

    It does if ``least_share`` of the item's windows match, or ``least_windows`` of
    them (13 words in a row).  A window matches if its words are the same but for
    case, or if it has ``least_literals`` ordinary words and differs consistently in
    its numbers, names and units.  An item shorter than a window is one window,
    and counts only if its words aren't an everyday phrase: one that more than
    ``common_docs`` documents and more than ``common_share`` of all hold.  Null
    and empty texts hold and match nothing; repeated rows count once.  Other columns
    are ignored.
    """
    questions = benchmark.select("item_id", "text").distinct()
    width = F.least(F.size(split_words(F.col("text"), False)), F.lit(WINDOW)).alias("width")
    items = questions.select("item_id", width, F.posexplode(literal_hashes("text")).alias("item_at", "hash"))
    widths = sorted(r.width for r in items.select("width").distinct().collect()) or [WINDOW]
    if widths[0] < WINDOW:
        everyday = common_items(docs, items.where(F.col("width") < WINDOW), [w for w in widths if w < WINDOW], common_docs, common_share)
        everyday = writer(docs.sparkSession, shared_dir(docs.sparkSession, "everyday-items"))(everyday, "ids")  # read several times
        questions, items = (rows.join(everyday, "item_id", "left_anti") for rows in (questions, items))
    sizes = items.groupBy("item_id").agg(F.countDistinct("item_at").alias("windows"))
    items = items.drop("width")
    templates = (template_windows(questions, "item_id", "text")
                 .where(F.size(F.filter("values", lambda v: v.isNull())) >= least_literals)
                 .select("item_id", F.col("at").alias("item_at"), "hash", F.col("values").alias("item_values")))
    if items.limit(broadcast_windows + 1).count() <= broadcast_windows:
        items, sizes, templates = F.broadcast(items), F.broadcast(sizes), F.broadcast(templates)

    matches = (docs.select("doc_id", F.explode(literal_hashes("text", widths)).alias("hash")).join(items, "hash")
               .select("doc_id", "item_id", "item_at"))
    if not templates.isEmpty():  # else no question has values that could be changed
        slots = F.filter(F.arrays_zip("item_values", "values"), lambda p: p["item_values"].isNotNull())
        aligned = (template_windows(docs, "doc_id", "text", widths).join(templates, "hash")
                   .where(~F.col("item_values").eqNullSafe(F.col("values")))  # the others match literally
                   .groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
                   .agg(F.collect_set("item_at").alias("places"), F.collect_set(slots).alias("slots"))
                   .withColumn("slots", F.array_distinct(F.flatten("slots"))))
        consistent = F.size("slots") == F.size(F.array_distinct(F.transform("slots", lambda p: p["item_values"])))
        matches = matches.union(aligned.where(consistent).select("doc_id", "item_id", F.explode("places")))
    return (matches.groupBy("doc_id", "item_id").agg(F.size(F.collect_set("item_at")).alias("matched"))
            .join(sizes, "item_id")
            .where((F.col("matched") >= least_windows) | (F.col("matched") >= least_share * F.col("windows")))
            .select("doc_id", "item_id", (F.col("matched") / F.col("windows")).alias("share")))
