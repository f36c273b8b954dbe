"""Find secrets in texts: known forms, and strings that look random.

Keys and passwords with a known form are found by pattern.  Other long strings
are judged by a battery of tests: which alphabet they are written in, and
whether their characters are spread over it evenly (chi-squared), change
between its lower and upper half as often as chance has it (runs), and do not
follow from the character before (serial correlation).  Words and names fail
these tests, the more clearly the longer they are.  Everything is a Spark
expression.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetops.llm.common import table

#: Known forms: kind, pattern, the group that must have so many characters.
FORMS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]

#: Strings that the tests judge.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"

#: Encodings from the narrowest: pattern and alphabet.
ENCODINGS = [("^[0-9]+$", "0123456789"), ("^[0-9a-f]+$", "0123456789abcdef"), ("^[0-9A-F]+$", "0123456789ABCDEF"),
             ("^[A-Z]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), ("^[a-z]+$", "abcdefghijklmnopqrstuvwxyz"),
             ("^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
             ("^[A-Z0-9]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
             ("^[a-z0-9]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
             ("^[A-Za-z]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
             ("", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz+/-")]

#: Share of strings taken for words that may yet be random.
FALSE_DISCOVERIES = 0.05


#: Values that are summed up at a time: a list that grows is copied at each step.
BLOCK = 256


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _running_sums(sizes: Column) -> Column:
    """For each value its sum with all before it: within blocks, then over them."""
    last = lambda values: F.coalesce(F.get(values, F.size(values) - 1), F.lit(0))
    grown = lambda values: F.aggregate(values, F.array().cast("array<int>"),
                                       lambda a, x: F.concat(a, F.array(last(a) + x)))
    blocks = F.transform(F.sequence(F.lit(0), (F.size(sizes) / BLOCK).cast("int")),
                         lambda i: grown(F.slice(sizes, i * BLOCK + 1, BLOCK)))
    return _let(blocks, lambda inner: _let(grown(F.transform(inner, last)), lambda outer: F.flatten(F.transform(
        inner, lambda values, i: _let(F.coalesce(F.get(outer, i - 1), F.lit(0)), lambda before: F.transform(
            values, lambda x: x + before))))))


def _spans(text: Column, pattern: str, kind: str, group: int, least: int) -> Column:
    """Matches of enough characters as structs of start, end, kind and string.

    Ends add up the text between matches and the matches themselves.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    judged = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    pairs = F.filter(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("found"), judged.alias("judged")),
                     lambda x: x["found"].isNotNull())

    def placed(x: Column, end: Column) -> Column:
        span = F.struct((end - F.length(x["found"])).alias("start"), end.alias("end"), F.lit(kind).alias("kind"),
                        x["found"].alias("string"))
        return F.when(F.length(x["judged"]) >= least, span)
    sizes = lambda found: F.transform(found, lambda x: F.length(x["gap"]) + F.length(x["found"]))
    return _let(pairs, lambda found: _let(sizes(found), lambda size: _let(_running_sums(size), lambda ends: F.filter(
        F.transform(found, lambda x, i: placed(x, F.get(ends, i))), lambda x: x.isNotNull()))))


def _touched(x: Column, spans: Column) -> Column:
    """Whether ``x`` overlaps one of the ``spans`` of one kind, by binary search.

    These are in order and apart, so only the last that starts before the end
    of ``x`` can reach it.
    """
    steps = F.array(*[F.lit(1 << i) for i in range(28, -1, -1)])
    before = F.aggregate(steps, F.lit(0), lambda n, step: F.when(
        F.get(spans, n + step - 1)["start"] < x["end"], n + step).otherwise(n))
    return (F.size(spans) > 0) & F.coalesce(F.get(spans, before - 1)["end"] > x["start"], F.lit(False))


def _normal_tail(z: Column) -> Column:
    """Two-sided p-value of a standard normal value (error under 1e-7)."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    return F.least(F.lit(1.0), 2 * F.exp(-z * z / 2) / 2.5066282746 * series)


def p_random(string: Column) -> Column:
    """How well a string passes as random: the smallest of three p-values, times three.

    The alphabet is the narrowest encoding that holds all of its characters.
    """
    alphabet = F.coalesce(*[F.when(string.rlike(pattern), F.lit(letters)) for pattern, letters in ENCODINGS])
    add = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    pairs = lambda x: F.arrays_zip(F.slice(x, 1, F.size(x) - 1).alias("x"), F.slice(x, 2, F.size(x)).alias("y"))

    def tests(s: Column) -> Column:
        codes, n, k, mean = s["codes"], s["n"], s["k"], s["mean"]
        squares = add(F.transform(F.array_distinct(codes), lambda c: F.pow(
            F.size(F.filter(codes, lambda x: x == c)).cast("double"), F.lit(2.0))))
        # Wilson-Hilferty: the cube root of chi-squared over its freedom is near normal.
        spread = 2 / (9 * (k - 1))
        uneven = (F.pow((k / n * squares - n) / (k - 1), F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread)
        ups = add(s["high"])
        expected = 2 * ups * (n - ups) / n + 1
        runs = 1 + add(F.transform(pairs(s["high"]), lambda p: F.abs(p["x"] - p["y"])))
        changes = F.when(expected > 2, (runs - expected) / F.sqrt((expected - 1) * (expected - 2) / (n - 1))).otherwise(9.0)
        variance = add(F.transform(codes, lambda x: (x - mean) * (x - mean)))
        serial = F.when(variance > 0, F.sqrt(n) * add(F.transform(
            pairs(codes), lambda p: (p["x"] - mean) * (p["y"] - mean))) / variance).otherwise(9.0)
        # Only too uneven spreads speak against chance.
        return F.least(F.lit(1.0), 3 * F.least(
            F.when(uneven > 0, _normal_tail(uneven) / 2).otherwise(0.5), _normal_tail(changes), _normal_tail(serial)))

    codes = lambda letters: F.transform(F.filter(F.split(string, ""), lambda c: c != ""),
                                        lambda c: F.instr(letters, c).cast("double") - 1)
    measured = lambda x, k: F.struct(x.alias("codes"), F.size(x).cast("double").alias("n"), k.alias("k"),
                                     (add(x) / F.size(x)).alias("mean"),
                                     F.transform(x, lambda c: (c >= k / 2).cast("double")).alias("high"))
    return _let(alphabet, lambda letters: _let(codes(letters), lambda x: _let(
        measured(x, F.length(letters).cast("double")), tests)))


def _random_ones(judged: Column) -> Column:
    """Of one text's strings, those that the tests do not tell from random.

    A weighted Benjamini-Hochberg step takes the surest words out first.  The
    weights are the lengths, since longer strings give the tests more power.
    """
    size = F.size(judged)
    total = F.aggregate(judged, F.lit(0.0), lambda a, x: a + F.length(x["string"]))
    weighted = lambda length: F.transform(judged, lambda x: x["p"] * length / size / F.length(x["string"]))

    def level(values: Column) -> Column:
        passed = F.transform(F.array_sort(values), lambda p, i: F.when(p <= FALSE_DISCOVERIES * (i + 1) / size, p))
        return F.coalesce(F.array_max(passed), F.lit(-1.0))
    return _let(total, lambda length: _let(weighted(length), lambda values: _let(level(values), lambda least: F.filter(
        judged, lambda x, i: F.get(values, i) > least))))


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets`` of every document.

    ``secrets`` are structs of ``start``, ``form``, ``end`` (code points, end
    exclusive) and ``kind``: ``assign``, ``access``, ``hex`` for the known forms
    and ``random`` for other long strings that pass as random.
    They are in order of start and form; known forms of different kinds may
    overlap, random strings never overlap them.  Null and empty texts have
    none; other columns are ignored, and repeated rows give repeated results.
    Texts are read whole; the time for one grows about with its length, also
    if it is full of secrets.
    """
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<struct<start:int,end:int,kind:string,string:string>>")
    hints = {"assign": text.rlike("[:=]") & text.rlike("(?i)pass|secret|token|api_?key"),
             "access": F.contains(text, F.lit("AKIA")), "hex": text.rlike("[0-9a-f]{24}")}
    forms = [F.when(hints[kind], _spans(text, pattern, kind, group, least)).otherwise(none)
             for kind, pattern, group, least in FORMS]
    other = F.when(text.rlike(CANDIDATE), _spans(text, CANDIDATE, "random", 0, 20)).otherwise(none)
    found = documents.select("doc_id", _let(F.struct(*[x.alias(kind) for x, (kind, *_) in zip(forms, FORMS)], other.alias("other")),
                                            lambda x: F.struct(F.concat(*[x[kind] for kind, *_ in FORMS]).alias("known"), F.filter(
                                                x["other"], lambda y: ~reduce(or_, [_touched(y, x[kind]) for kind, *_ in FORMS]))
                                                .alias("free"))).alias("found")).select("doc_id", "found.*")
    judged = F.transform("free", lambda x: x.withField("p", p_random(x["string"])))
    chosen = _let(judged, lambda strings: F.when(F.size(strings) > 0, _random_ones(strings)).otherwise(strings))
    place = {kind: i for i, kind in enumerate([*(f[0] for f in FORMS), "random"])}
    order = F.create_map(*[F.lit(x) for pair in place.items() for x in pair])
    plain = lambda x: F.struct(x["start"].alias("start"), order[x["kind"]].alias("form"),
                               x["end"].alias("end"), x["kind"].alias("kind"))
    return found.select("doc_id", F.array_sort(F.concat(
        F.transform("known", plain), F.transform(chosen, plain))).alias("secrets"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts of the known forms and all spans."""
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    known = F.filter("secrets", lambda x: x["kind"] != "random")
    return find_secrets(table(spark, root, "documents")).select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind, *_ in FORMS],
        F.sha2(written(known), 256).alias("base_sha256"), written("secrets").alias("spans"))
