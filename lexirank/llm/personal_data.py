"""Find personal data: fixed rules for four kinds, and boosted trees for what they miss.

Generators propose spans that look like secrets, keys, local phone numbers, identity
numbers or bank accounts; they may overlap.  Gradient-boosted trees judge each by its format
and the words before it.  They learn from made-up examples of every form, in places that
give it away and in others, and from spans of the documents that rules can tell: values
assigned to a password or key, and long words without a digit.  The threshold is the
lowest at which these are told apart with the wanted precision; where none is, no span is
accepted.

Everything runs as DataFrame expressions; the trees are Spark's own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import saved, whole_text

#: Patterns match at the same places as without the look-behinds and possessive
#: quantifiers, which only spare the search from trying a run again from each character.
BASE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){11,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PROPOSED = {
    "secret": r"(?<![A-Za-z0-9])[A-Za-z0-9]{16,}+(?![A-Za-z0-9])",
    "local_phone": r"\([0-9]{2,4}\) ?[0-9]{3,4}-[0-9]{3,4}(?![0-9])",
    "key": r"(?<![A-Za-z0-9_-])(?=[A-Za-z0-9_-]{16})[A-Za-z0-9]++(?:[_-]++[A-Za-z0-9]++)++(?![A-Za-z0-9_-])",
    "plain_phone": r"(?<![A-Za-z0-9+-])(?<![0-9][ .])[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])",
    "identity": r"(?<![A-Za-z0-9-])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![A-Za-z0-9-])",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
}
_CONTEXT = r"(?i)token|key|secret|passw|phone|\btel|call|mail|card|account|bank|iban|\bssn|security|identity|\+[0-9]"
_ASSIGNED = r"(?i)(token|key|secret|passw[a-z]*)[\"']? ?[:=] ?[\"']?$"
#: Made-up forms of each kind (9: a digit, f: a hexadecimal one, F: a capital letter), and
#: what stands before personal data and before other things that look alike.
EXAMPLES = {
    "secret": (("f" * 40, "f" * 32, "fF9fF9fF9fF9fF9fF9fF"), ('token = "', "api_key: ", "secret=", 'PASSWORD: "'), ("commit ", "checksum ", "in the file ", "and ")),
    "local_phone": (("(999) 999-9999",), ("phone ", "call ", "+9 ", "Tel: "), ("table ", "rows ", "sum of ", "and ")),
    "key": (("ff_ffff-ffffffffffff", "fff-ffffffff-ffff-ffffffff"), ("key: ", "secret=", 'token = "'), ("branch ", "in the file ", "and ")),
    "plain_phone": (("999-999-9999", "999 999 9999", "999.999.9999"), ("phone: ", "call ", "tel. "), ("part no. ", "range ", "and ")),
    "identity": (("999-99-9999", "999 99 9999"), ("ssn ", "security number ", "identity: "), ("part no. ", "score ", "and ")),
    "iban": (("FF99 9999 9999 9999 9999 99", "FF99FFFF99999999999999"), ("IBAN ", "account: ", "bank "), ("serial ", "model ", "and ")),
}
_SPAN = "array<struct<start:int,end:int,value:string,before:string>>"
FEATURES = ("size", "digits", "letters", "upper", "marks", "runs", "context", "opening")


_SPANS_AT_ONCE = 64


def _with(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def find(text: Column, pattern: str, likely: str) -> Column:
    """Matches of ``pattern`` as ``start, end, value, before``: code points, and what stands before.

    Spans are added up in chunks, then chunk by chunk, so that a text with very many takes
    time in proportion.
    """
    pieces, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast(_SPAN)

    def step(state, pair):
        begin = state["at"] + F.length(pair["piece"])
        end = begin + F.length(pair["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"), F.right(pair["piece"], F.lit(16)).alias("before"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).cast(_SPAN).alias("spans"))

    def add(state, chunk):
        found = F.aggregate(chunk, F.struct(state["at"].alias("at"), none.alias("spans")), step)
        return _with(found, lambda f: F.struct(f["at"].alias("at"), F.concat(state["chunks"], F.array(f["spans"])).cast(f"array<{_SPAN}>").alias("chunks")))

    def spans(pairs):
        chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / _SPANS_AT_ONCE)),
                             lambda k: F.slice(pairs, (k * _SPANS_AT_ONCE + 1).cast("int"), F.lit(_SPANS_AT_ONCE)))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("chunks"))
        return F.when(F.size(pairs) > 0, F.flatten(F.aggregate(chunks, start, add, lambda s: s["chunks"]))).otherwise(none)

    def paired(values):
        return F.zip_with(F.slice(pieces, F.lit(1), F.size(values)), values, lambda p, v: F.struct(p.alias("piece"), v.alias("value")))

    return F.when(text.rlike(likely), _with(_with(values, paired), spans)).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    """The check that a match of the kind has to pass."""
    n = F.length(_digits(value))
    return {
        "email": F.lit(True),
        "ip": value.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$"),
        "card": n.between(12, 19) & _luhn(_digits(value)),
        "phone": n.between(9, 15),
    }[kind]


_LIKELY = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][ -]?[0-9]", "phone": r"\+[0-9]",
           "secret": "[A-Za-z0-9]{16}", "local_phone": r"\([0-9]",
           "key": "[A-Za-z0-9][_-]+[A-Za-z0-9]", "plain_phone": "[0-9]{3}[ .-][0-9]{3}[ .-][0-9]", "identity": "[0-9]{3}[ -][0-9]{2}[ -][0-9]",
           "iban": "[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}"}


def _with_features(spans: DataFrame) -> DataFrame:
    """Format and context of each ``value, before`` as numbers."""
    value, size = F.col("value"), F.length("value").cast("double")

    def share(pattern):
        return F.length(F.regexp_replace(value, pattern, "")) / size

    return spans.withColumns({
        "size": size, "digits": share("[^0-9]"), "letters": share("[^A-Za-z]"), "upper": share("[^A-Z]"), "marks": share("[A-Za-z0-9]"),
        "runs": F.regexp_count(value, F.lit("[0-9]+")).cast("double"), "context": F.col("before").rlike(_CONTEXT).cast("double"),
        "opening": F.col("before").rlike("[\"'(:=] ?$").cast("double")})


def examples(spark: SparkSession, times: int = 40) -> DataFrame:
    """Made-up spans of every kind as ``value, before, good``."""
    rows = [F.struct(F.lit(form).alias("form"), F.lit(before).alias("before"), F.lit(good).alias("good"))
            for forms, *places in EXAMPLES.values() for good, befores in zip((True, False), places) for form in forms for before in befores]

    def drawn(letter, k):
        n = F.xxhash64("id", "e.form", "e.before", k)
        return F.when(letter == "9", F.pmod(n, F.lit(10)).cast("string")).when(letter == "f", F.substring(F.lit("0123456789abcdef"), F.pmod(n, F.lit(16)).cast("int") + 1, F.lit(1))).when(
            letter == "F", F.char(F.pmod(n, F.lit(26)) + 65)).otherwise(letter)

    made = spark.range(times).select("id", F.explode(F.array(*rows)).alias("e"))
    return made.select(F.array_join(F.transform(F.split("e.form", ""), drawn), "").alias("value"), "e.before", "e.good")


def _chance() -> Column:
    return F.round(vector_to_array("probability")[1], 2)


def train_judge(spans: DataFrame, precision: float = 0.95):
    """Fit the trees on all ``spans(value, before, good)``.

    Returns the model and its threshold, or None where spans of only one sort exist.
    Spans with equal features and label are one row, which weighs as much as they are.
    A fifth of the values isn't trained on and sets the threshold, for probabilities as
    ``_chance`` rounds them.  It is above 1 where no probability reaches the precision.
    """
    apart = F.pmod(F.xxhash64("value"), F.lit(5)) == 0
    rows = _with_features(spans.where("good IS NOT NULL")).groupBy(*FEATURES, F.col("good").cast("double").alias("label"), apart.alias("apart"))
    rows = saved(rows.agg(F.count(F.lit(1)).cast("double").alias("spans")), "personal_data_examples")
    if rows.select("label").distinct().count() < 2:
        return None
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=1, weightCol="spans").fit(vectors.transform(rows.where("NOT apart")))
    judged = model.transform(vectors.transform(rows.where("apart"))).select(
        _chance().alias("p"), "label", "spans").groupBy("p").agg(F.sum(F.col("label") * F.col("spans")).alias("good"), F.sum("spans").alias("n"))
    threshold, good, n = 2.0, 0.0, 0
    for row in sorted(judged.collect(), key=lambda r: -r.p):
        good, n = good + row.good, n + row.n
        if good / n >= precision:
            threshold = min(threshold, row.p)
    return model, threshold


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Spans of personal data in each row of ``documents(doc_id, text)``.

    Returns ``doc_id``, ``base`` with the spans of the four fixed kinds and ``added`` with
    those that the trees accept, both as arrays of ``start, rank, kind, end`` in order of
    start and kind.  Positions count code points; ends are exclusive.  Null and empty
    texts have none.  doc_id must tell rows apart; a row without one gets base spans only.
    """
    text = whole_text()
    found = documents.select("doc_id", *(find(text, p, _LIKELY[k]).alias(k) for k, p in (BASE | PROPOSED).items()))
    found = saved(found, "personal_data_found")
    ranks = {kind: i for i, kind in enumerate(BASE | PROPOSED)}

    def spans(kind):
        good = F.filter(kind, lambda s: valid(kind, s["value"]))
        return F.transform(good, lambda s: F.struct(s["start"], F.lit(ranks[kind]).alias("rank"), F.lit(kind).alias("kind"), s["end"]))

    base = found.select("doc_id", F.array_sort(F.concat(*map(spans, BASE))).alias("base"))
    labelled = examples(documents.sparkSession)
    for kind in ("secret", "key"):
        rows = found.select(F.explode(kind).alias("s")).select("s.*")
        good = F.when(~F.col("value").rlike("[0-9]"), False).when(F.col("before").rlike(_ASSIGNED), True)
        labelled = labelled.union(rows.select("value", "before", good.alias("good")))
    judge = train_judge(labelled)
    if judge is None:
        return base.withColumn("added", F.filter("base", lambda s: F.lit(False)))
    model, threshold = judge
    proposed = [found.select("doc_id", F.lit(k).alias("kind"), F.lit(ranks[k]).alias("rank"), F.explode(k).alias("s")) for k in PROPOSED]
    rows = _with_features(reduce(DataFrame.union, proposed).select("doc_id", "kind", "rank", "s.*").where(F.col("value").rlike("[0-9]")))
    accepted = model.transform(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)).where(
        _chance() >= threshold)
    added = accepted.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "rank", "kind", "end"))).alias("added"))
    return base.join(added, "doc_id", "left").withColumn("added", F.coalesce("added", F.filter("base", lambda s: F.lit(False))))
