"""Find secrets in texts: by known forms, and by how random a string is.

Passwords given to a name, access keys and long hexadecimal strings have patterns. Other
long strings are put through three tests of randomness in the encoding that their
characters suggest: whether all symbols are equally common, whether runs of high and low
symbols have the expected number, and whether neighbours are uncorrelated. Ordinary
identifiers and paths fail them. The strings that fail are told apart by a false-discovery
control of its own for each class of lengths, as long strings fail far more surely than
short ones; what it can't reject as random is reported.

All of this is SQL. The only values fetched are one threshold per class of lengths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm import corpus
from keyflow.sources.storage import new_output_dir, write_table

ASSIGNED = (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
#: Maximal runs of the characters are matched, so a least length can stand in the pattern.
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
STRING = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ["assign", "access", "hex", "random"]

_ALPHABETS = {
    "hex": ("^[0-9a-fA-F]+$", "0123456789abcdef"),
    "base32": ("^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    "base64": ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
}
_SPAN = "struct<start:bigint,kind:int,end:bigint,value:string>"


def _spans(text: Column, pattern: str, kind: int, keep_from: int = 0, group: int = 0) -> Column:
    """Start, kind, end and value of all matches whose ``group`` has ``keep_from`` characters or more.

    A match starts where the texts between the matches, and those matched before it, end.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["between"])
        end = start + F.length(match["found"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), match["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(match["value"]) >= keep_from, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(f"array<{_SPAN}>")
    matches = F.arrays_zip(between.alias("between"), found.alias("found"), value.alias("value"))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(matches, start, add, lambda state: state["spans"])).otherwise(none)


def _normal_tail(z: Column) -> Column:
    """The chance that a normal variable lies further from 0 than ``z`` (Abramowitz and Stegun 7.1.26)."""
    x = F.abs(z) / F.lit(2 ** 0.5)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.3275911) * x)
    series = F.lit(0.0)
    for c in (1.061405429, -1.453152027, 1.421413741, -0.284496736, 0.254829592):
        series = (series + F.lit(c)) * t
    return series * F.exp(-x * x)


def randomness(strings: DataFrame, value: str = "value") -> DataFrame:
    """``strings`` with ``p``: how likely a random string of its encoding looks no more random.

    The encoding is the first of hexadecimal, base 32 and base 64 that has all characters.
    """
    text = F.translate(F.col(value), "-_", "+/")
    encoding, symbols = F.lit("base64"), F.lit(_ALPHABETS["base64"][1])
    for name in ("base32", "hex"):
        pattern, alphabet = _ALPHABETS[name]
        encoding = F.when(F.col(value).rlike(pattern), F.lit(name)).otherwise(encoding)
        symbols = F.when(F.col(value).rlike(pattern), F.lit(alphabet)).otherwise(symbols)
    coded = strings.withColumn("__symbols", symbols).withColumn(
        "__text", F.when(encoding == "hex", F.lower(text)).otherwise(text))
    codes = F.transform(F.split("__text", ""), lambda c: (F.instr(F.col("__symbols"), c) - 1).cast("double"))
    coded = coded.select(*strings.columns, F.length("__symbols").cast("double").alias("__k"),
                         F.filter(codes, lambda c: c >= 0).alias("__codes"))
    n, k, x = F.size("__codes"), F.col("__k"), F.col("__codes")
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    # Uniform symbols: chi-squared, brought to a normal variable by its cube root.
    squares = total(F.transform(F.sequence(F.lit(0), F.lit(63)), lambda s: F.pow(F.size(F.filter(x, lambda c: c == s)), 2)))
    free = k - 1
    uneven = (F.cbrt((k / n * squares - n) / free) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
    # Neighbours: how often they lie on different sides of the middle, and their correlation.
    a, b = F.slice(x, F.lit(1), n - 1), F.slice(x, F.lit(2), n - 1)
    sides = total(F.zip_with(a, b, lambda u, v: ((u < k / 2) != (v < k / 2)).cast("double")))
    runs = (sides - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    middle = (k - 1) / 2
    serial = total(F.zip_with(a, b, lambda u, v: (u - middle) * (v - middle))) / ((k * k - 1) / 12 * F.sqrt(n - 1))
    tests = coded.select(*strings.columns, F.greatest(uneven, F.lit(0.0)).alias("__u"), runs.alias("__r"), serial.alias("__s"))
    # The sum of three squares has a chi-squared distribution of 3 degrees of freedom.
    far = F.least(F.pow("__u", 2) + F.pow("__r", 2) + F.pow("__s", 2), F.lit(1400.0))
    return tests.select(*strings.columns,
                        (_normal_tail(F.sqrt(far)) + F.sqrt(F.lit(0.6366197723675814) * far) * F.exp(-far / 2)).alias("p"))


def _length_class(length: Column) -> Column:
    return F.floor(F.log2(length) * 2).cast("int")


def _thresholds(tested: DataFrame, rate: float) -> dict[int, float]:
    """For each class of lengths, the p up to which strings are not random (Benjamini and Hochberg).

    Strings are counted by steps of p; each step stands for its upper end.
    """
    step = F.floor(F.least(-F.log2(F.greatest("p", F.lit(1e-300))), F.lit(900.0)) * 8)
    counts = tested.groupBy(_length_class(F.length("value")).alias("class"), step.alias("step")).count()
    upto = Window.partitionBy("class").orderBy(F.desc("step"))
    everything = Window.partitionBy("class")
    upper = F.pow(F.lit(2.0), -F.col("step") / 8)
    rejected = counts.select("class", upper.alias("upper"), F.sum("count").over(upto).alias("below"),
                             F.sum("count").over(everything).alias("all")).where(
        F.col("upper") * F.col("all") <= F.lit(rate) * F.col("below"))
    return {row["class"]: row["p"] for row in rejected.groupBy("class").agg(F.max("upper").alias("p")).collect()}


def find_secrets(docs: DataFrame, rate: float = 0.05) -> DataFrame:
    """(doc_id, secrets) for every row: spans (start, kind, end) in code points, end exclusive, in order.

    ``docs`` needs ``doc_id`` and ``text``; null text counts as empty. ``kind`` is a number
    into :data:`KINDS`. ``rate`` bounds the share of random strings among those set aside
    as not random. Strings that overlap a span of a known form are not reported again. Repeated rows are
    searched each, and no rows give no rows.
    """
    spark = docs.sparkSession
    text = F.col("text")
    known = F.concat(_spans(text, ASSIGNED, 0, keep_from=8, group=2), _spans(text, ACCESS, 1), _spans(text, HEX, 2))
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", F.transform(known, lambda s: s.dropFields("value")).alias("known"), _spans(text, STRING, 3).alias("strings"))
    apart = F.filter("strings", lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    found = write_table(found.select("doc_id", "known", apart.alias("strings")), new_output_dir(spark, "secrets"))
    # Equal strings are tested once.
    values = found.select(F.explode("strings.value").alias("value")).distinct()
    tested = write_table(randomness(values), new_output_dir(spark, "strings-tested"))
    limits = _thresholds(tested, rate)
    limit = F.lit(0.0)
    for length_class, p in limits.items():
        limit = F.when(_length_class(F.length("value")) == length_class, F.lit(p)).otherwise(limit)
    random = tested.where(F.col("p") > limit).select("value")

    row = F.monotonically_increasing_id()
    marked = write_table(found.withColumn("row", row), new_output_dir(spark, "secrets-rows"))
    spans = (marked.where(F.size("strings") > 0).select("row", F.explode("strings").alias("s"))
             .join(random, F.col("s.value") == F.col("value")).groupBy(F.col("row").alias("of"))
             .agg(F.collect_list(F.col("s").dropFields("value")).alias("more")))
    more = F.coalesce("more", F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>"))
    return marked.join(spans, F.col("row") == F.col("of"), "left").select(
        "doc_id", F.array_sort(F.concat("known", more)).alias("secrets"))


def _joined(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds secrets: counts of the known forms, and all spans as text."""
    found = find_secrets(corpus.load(spark, root, "documents"))
    known = F.filter("secrets", lambda s: s["kind"] < 3)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(_joined(known), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans"))
