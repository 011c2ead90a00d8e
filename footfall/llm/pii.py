"""Personal data in text: exact patterns, and candidates that boosted trees judge.

E-mail addresses, network addresses, payment cards and international phone numbers are
found by patterns with checks, and always reported.  Looser patterns then propose further
spans, which may overlap: disguised addresses, local phone numbers, account and identity
numbers.  Gradient-boosted trees judge them by their format and by what stands before and
after them.

There are no labelled spans, so the trees learn to tell checked spans from unchecked
candidates.  A real find among the unchecked ones scores like a checked one; the threshold
is therefore calibrated as half the mean score of checked spans that the trees have not
seen, which is where an unlabelled candidate is as likely to be real as not.

Only DataFrame and SQL functions and Spark's own trees are used.  Spans count code points,
end exclusive.  NULL and empty texts have no spans; repeated rows have equal ones.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.storage import stored

#: Spans that the trees are trained on; more are sampled down to about this many.
MAX_TRAINING = 40_000

#: Kinds in the order in which spans with the same start are listed.
BASE = ("email", "ip", "card", "phone")
KINDS = (*BASE, "hidden_email", "local_phone", "id_number", "account")

#: The characters before the @ of an address.  A match begins where a run of them begins, or right after
#: the match before, so that long runs are read once.
_MAILBOX = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"

#: Repeated groups are possessive: Java keeps a stack frame for each turn of others, too many in long runs.
PATTERNS = {
    "email": _MAILBOX + r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)++",
    "ip": r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "hidden_email": _MAILBOX + r"\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]+(\x20?([(\[]dot[)\]]|\.)\x20?[A-Za-z0-9-]+)++",
    "local_phone": r"\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}",
    "id_number": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "account": r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}",
}
#: What a text must hold for a pattern to be worth trying.
_NEEDS = {"email": ("@",), "phone": ("+",), "hidden_email": ("(at)", "[at]")}

_CUES = r"(?i)(mail|contact|phone|tel|call|fax|mobile|card|visa|iban|account|ssn|address|ip)\W*$"
_FEATURES = ["size", "digits", "letters", "separators", "dots", "at", "plus", "luhn", "cue", "joined_before", "joined_after"]
_SPAN = "array<struct<kind: string, start: int, end: int, value: string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """Whether the digits of a value pass the check used for payment cards."""
    digit = lambda x, i: x.cast("int") * (1 + i % 2) - F.when((i % 2 == 1) & (x.cast("int") > 4), 9).otherwise(0)
    digits = F.filter(F.split(F.reverse(_digits(value)), ""), lambda x: x != "")
    return F.aggregate(F.transform(digits, digit), F.lit(0), lambda a, x: a + x) % 10 == 0


def _checked(kind: str, value: Column) -> Column:
    size = F.length(_digits(value))
    if kind == "ip":
        part = lambda x: (F.length(F.ltrim(x, F.lit("0"))) <= 3) & (F.coalesce(F.substring(F.concat(F.lit("0"), F.ltrim(x, F.lit("0"))), 1, 4).cast("int"), F.lit(0)) <= 255)
        return F.forall(F.split(value, r"\."), part)
    if kind == "card":
        return size.between(12, 19) & luhn(value)
    if kind == "phone":
        return size.between(9, 15)
    return F.lit(True)


def _matches(text: Column, kind: str) -> Column:
    """All leftmost matches of a pattern with their places: the text is split at the matches,
    and the lengths of pieces and matches add up to the places."""
    pattern = F.lit(PATTERNS[kind])
    both = F.arrays_zip(F.split(text, PATTERNS[kind], -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def add(found: Column, x: Column) -> Column:
        begin = found["at"] + F.length(x["gap"])
        end = begin + F.coalesce(F.length(x["value"]), F.lit(0))
        span = F.array(F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), x["value"].alias("value")))
        return F.struct(end.alias("at"), F.when(x["value"].isNotNull(), F.concat(found["spans"], span.cast(_SPAN))).otherwise(found["spans"]).alias("spans"))

    spans = F.aggregate(both, start, add)["spans"]
    if kind in BASE:
        spans = F.filter(spans, lambda s: _checked(kind, s["value"]))
    needs = _NEEDS.get(kind)
    worth = text.rlike("[0-9]") if not needs else F.contains(text, F.lit(needs[0]))
    for other in (needs or ())[1:]:
        worth = worth | F.contains(text, F.lit(other))
    return F.when(worth, spans).otherwise(F.array().cast(_SPAN))


def _features(spans: DataFrame) -> DataFrame:
    """Format and context features of spans with ``value``, ``before`` and ``after``."""
    value, count = F.col("value"), lambda pattern: F.regexp_count("value", F.lit(pattern)).cast("double")
    flags = {"luhn": luhn(value), "cue": F.col("before").rlike(_CUES), "joined_before": F.col("before").rlike("[A-Za-z0-9]$"),
             "joined_after": F.col("after").rlike("^[A-Za-z0-9]")}
    rows = spans.withColumns({
        "size": F.length(value).cast("double"), "digits": count("[0-9]"), "letters": count("[A-Za-z]"), "separators": count(r"[\x20()-]"),
        "dots": count(r"\."), "at": count(r"@|[(\[]at[)\]]"), "plus": count(r"\+"), **{k: v.cast("double") for k, v in flags.items()}})
    return VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(rows)


def _judged(spans: DataFrame) -> DataFrame | None:
    """The candidates that the trees take for personal data; None where there is nothing to learn from."""
    counts = {r["checked"]: r["count"] for r in spans.groupBy("checked").count().collect()}
    if min(counts.get(True, 0), counts.get(False, 0)) < 10:
        return None
    share = min(1.0, MAX_TRAINING / sum(counts.values()))
    draw = F.pmod(F.xxhash64("value", "before"), F.lit(1_000_000)) / 1_000_000
    rows = _features(spans).withColumn("label", F.col("checked").cast("double")).withColumn("_draw", draw)
    learned = F.col("_draw") < 0.8 * share
    trees = GBTClassifier(maxIter=10, maxDepth=3, seed=1).fit(rows.where(learned))
    score = vector_to_array("probability")[1]
    unseen = trees.transform(rows.where("checked").where(~learned))
    mean = unseen.agg(F.avg(score)).first()[0]
    return trees.transform(rows.where("not checked")).where(score >= 0.5 * (mean or 1.0))


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with ``spans``: an array of ``(kind, start, end)`` in order."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    others = [c for c in docs.columns if c not in (text_col, "spans")]
    context = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
                                 F.substring(F.col("_text"), F.greatest(s["start"] - 19, F.lit(1)), F.least(s["start"], F.lit(20))).alias("before"),
                                 F.substring(F.col("_text"), s["end"] + 1, F.lit(5)).alias("after"))
    rows = docs.select(*others, text.alias("_text"), F.xxhash64(*[F.col(c) for c, kind in docs.dtypes if "map" not in kind]).alias("_row"))
    found = F.concat(*[_matches(F.col("_text"), kind) for kind in KINDS])
    found = stored(rows.select(*others, "_row", F.transform(found, context).alias("_found")), "personal-data")
    spans = found.select("_row", F.inline("_found")).distinct().withColumn("checked", F.col("kind").isin(*BASE))
    base = F.transform(F.filter("_found", lambda s: s["kind"].isin(*BASE)), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    judged = _judged(spans)
    if judged is None:
        every = found.withColumn("_all", base)
    else:
        more = stored(judged.groupBy("_row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("_more")), "judged-spans")
        every = found.join(more, "_row", "left").withColumn("_all", F.when(F.col("_more").isNull(), base).otherwise(F.concat(base, "_more")))
    order = F.array(*[F.lit(k) for k in KINDS])
    keyed = F.transform("_all", lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    listed = F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return every.select(*others, listed.alias("spans"))
