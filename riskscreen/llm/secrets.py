"""Finding passwords, access keys and other random strings in texts, with Spark SQL functions only."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscreen.llm.scratch import Scratch
from riskscreen.sources.tables import read_table

ASSIGN = """(?i)(?:password|passwd|secret|token|api_?key)["']?\\x20*[:=]\\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
CANDIDATE = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
LEAST_SYMBOLS = 20  # of a random string, padding not counted
RUN = 256  # spans looked at together in texts that have very many
KINDS = ("assign", "access", "hex", "random")

#: Encodings in order of preference: pattern of the whole string, and its alphabet.
ENCODINGS = (
    ("^(?:[0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef"),
    ("^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
#: Chi-squared excess per character of ordinary words over uniform ones: alphabet size * sum of squared letter shares - 1.
TEXT_EXCESS = {16: 1.0, 32: 1.1, 64: 3.2}
VETO = 3.3  # standard deviations from randomness at which a single test rejects (0.1 %)
BIN = 8  # bins per power of ten of a p-value
BINS = 400

SPAN = "array<struct<start:int,kind:int,end:int,text:string>>"


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """then(value), with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def sums_before(numbers: Column, i: Column, heads: Column) -> Column:
    """The sum of the numbers before position i; heads has it for every RUN-th position."""
    rest = F.slice(numbers, F.floor(i / RUN).cast("int") * RUN + 1, i % RUN)
    return F.get(heads, F.floor(i / RUN).cast("int")) + F.aggregate(rest, F.lit(0), lambda a, x: a + x)


def spans(text: Column, pattern: str, kind: int) -> Column:
    """All leftmost non-overlapping matches: start, kind, end (exclusive, in code points) and matched text.

    Spark has no function for match positions. They follow from the lengths of the
    matches and of the texts between them, which split() returns.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), 0)
    gaps = F.transform(F.split(text, pattern, -1), F.length)

    def with_steps(s: Column) -> Column:
        steps = F.transform(s["found"], lambda m, i: F.get(s["gaps"], i) + F.length(m))
        return F.struct(s["found"].alias("found"), s["gaps"].alias("gaps"), steps.alias("steps"))

    def with_heads(s: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(s["steps"]), F.lit(1)), F.lit(RUN))
        total = lambda at: F.aggregate(F.slice(s["steps"], at, RUN), F.lit(0), lambda a, x: a + x)
        heads = F.aggregate(starts, F.array(F.lit(0)), lambda a, at: F.array_append(a, F.element_at(a, -1) + total(at)))
        return F.struct(s["found"].alias("found"), s["gaps"].alias("gaps"), s["steps"].alias("steps"), heads.alias("heads"))

    def placed(s: Column) -> Column:
        def place(match: Column, i: Column) -> Column:
            start = sums_before(s["steps"], i, s["heads"]) + F.get(s["gaps"], i)
            ends = let(start, lambda at: F.struct(at.alias("start"), (at + F.length(match)).alias("end")))
            return let(ends, lambda e: F.struct(
                e["start"].alias("start"), F.lit(kind).alias("kind"), e["end"].alias("end"), match.alias("text")
            ))

        return F.transform(s["found"], place)

    both = F.struct(found.alias("found"), gaps.alias("gaps"))
    all_spans = let(let(let(both, with_steps), with_heads), placed)
    return F.when(text.rlike(pattern), all_spans).otherwise(F.array().cast(SPAN))


def apart(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others, which are sorted by start.

    The others are looked through in runs, and only in those that reach the span.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.size(others), F.lit(1)), F.lit(RUN))
    runs = F.transform(F.transform(starts, lambda at: F.slice(others, at, RUN)), lambda run: F.struct(
        F.array_min(run["start"]).alias("start"), F.array_max(run["end"]).alias("end"), run.alias("run")
    ))
    meets = lambda x, y: (y["start"] < x["end"]) & (y["end"] > x["start"])
    return let(runs, lambda known: F.filter(
        spans, lambda x: ~F.exists(known, lambda r: F.coalesce(meets(x, r), F.lit(False)) & F.exists(r["run"], lambda y: meets(x, y)))
    ))


def below_normal(z: Column) -> Column:
    """Share of a normal distribution below z, by a logistic fit with an error under 0.0002."""
    return 1 / (1 + F.exp(-(1.5976 * z + 0.070565992 * z * z * z)))


def tested(found: Column) -> Column:
    """Adds the outcome of the test battery to each candidate: band, bin and regular.

    A string is read as symbols of the first encoding that fits it. Three tests hold it
    against random symbols: the chi-squared statistic of the symbol counts, the number of
    changes between the alphabet's lower and upper half, and the serial correlation of
    neighbours. regular says that one of them rejects randomness.

    band is the string's length as a power of two. bin is the chance that ordinary words
    of that length spread as evenly over the alphabet, in 1/BIN powers of ten.
    """

    def encoded(x: Column) -> Column:
        token = F.rtrim(x["text"], F.lit("="))
        alphabet = F.lit(ENCODINGS[-1][1])
        for pattern, symbols in reversed(ENCODINGS[:-1]):
            alphabet = F.when(token.rlike(pattern), F.lit(symbols)).otherwise(alphabet)
        token = F.when(F.length(alphabet) == 16, F.lower(token)).otherwise(F.translate(token, "-_", "+/"))
        return F.struct(x["start"].alias("start"), x["end"].alias("end"), alphabet.alias("alphabet"), token.alias("token"))

    def numbers(x: Column) -> Column:
        symbols = F.filter(F.split(x["token"], ""), lambda c: c != "")
        codes = F.transform(symbols, lambda c: F.instr(x["alphabet"], c))
        return F.struct(x["start"].alias("start"), x["end"].alias("end"), F.length(x["alphabet"]).alias("k"), codes.alias("codes"))

    def statistics(x: Column) -> Column:
        codes, k, n = x["codes"], x["k"].cast("double"), F.size(x["codes"]).cast("double")
        squares = F.aggregate(
            F.array_distinct(codes), F.lit(0.0), lambda a, d: a + F.pow(F.size(F.filter(codes, lambda c: c == d)), F.lit(2))
        )
        nexts = F.zip_with(
            F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b"))
        )
        changes = F.size(F.filter(nexts, lambda p: (p["a"] * 2 > k) != (p["b"] * 2 > k)))
        middle = (k + 1) / 2
        products = F.aggregate(nexts, F.lit(0.0), lambda a, p: a + (p["a"] - middle) * (p["b"] - middle))
        return F.struct(
            x["start"].alias("start"),
            x["end"].alias("end"),
            k.alias("k"),
            n.alias("n"),
            (squares * k / n - n).alias("chi"),
            ((changes - (n - 1) / 2) / (F.sqrt(n - 1) / 2)).alias("runs"),
            (products / ((k * k - 1) / 12) / F.sqrt(n - 1)).alias("serial"),
        )

    def verdict(x: Column) -> Column:
        free = x["k"] - 1
        uneven = (F.cbrt(F.greatest(x["chi"], F.lit(0.0)) / free) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
        excess = F.when(x["k"] == 16, TEXT_EXCESS[16]).when(x["k"] == 32, TEXT_EXCESS[32]).otherwise(TEXT_EXCESS[64])
        as_text = (x["chi"] - free - excess * x["n"]) / F.sqrt(2 * free + 4 * excess * x["n"])
        chance = F.greatest(below_normal(as_text), F.lit(1e-40))
        return F.struct(
            x["start"].alias("start"),
            x["end"].alias("end"),
            F.floor(F.log2(x["n"])).cast("int").alias("band"),
            F.least(F.floor(-BIN * F.log10(chance)), F.lit(BINS)).cast("int").alias("bin"),
            ((uneven > VETO) | (F.abs(x["runs"]) > VETO) | (F.abs(x["serial"]) > VETO)).alias("regular"),
        )

    for step in (encoded, numbers, statistics, verdict):
        found = F.transform(found, step)
    return found


def least_bins(candidates: DataFrame, false_share: float) -> dict[int, int]:
    """Per length band the lowest bin that counts as random.

    Benjamini and Hochberg's rule, over counts per bin: of the candidates called random in
    a band, at most false_share are expected to be ordinary words. Long strings give small
    chances easily and short ones don't, so each band has its own limit. The counts have
    at most BINS rows per band.
    """
    counts = candidates.groupBy("band", "bin").agg(F.count("*").alias("n")).orderBy("band", F.desc("bin")).collect()
    limits: dict[int, int] = {}
    for band in {r["band"] for r in counts}:
        rows = [r for r in counts if r["band"] == band]
        total, upto = sum(r["n"] for r in rows), 0
        for r in rows:
            upto += r["n"]
            if 10 ** (-r["bin"] / BIN) <= false_share * upto / total:
                limits[band] = r["bin"]
    return limits


def find_secrets(
    docs: DataFrame, scratch: Scratch, false_share: float = 0.01, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Secrets in every text, as spans of code points (end exclusive).

    Three kinds follow from their form: values assigned to a name like password or
    api_key (assign), access key ids (access) and long hexadecimal strings (hex). The kind
    random holds other strings of 20 or more symbols that the test battery can't tell from
    random ones, with the share of ordinary words among them held at false_share.

    Returns the id, found and extra: arrays of (start, kind, end), sorted; kind is an index
    of KINDS. Null and empty texts have none. Repeated rows each get a row, and other
    columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    assigned = F.filter(spans(text, ASSIGN, 0), lambda x: F.length(F.regexp_extract(x["text"], ASSIGN, 1)) >= 6)
    found = F.concat(assigned, spans(text, ACCESS, 1), spans(text, HEX, 2))
    found = F.transform(found, lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end")))
    docs = docs.withColumns({"found": F.array_sort(found), "other": spans(text, CANDIDATE, 3)})
    long = F.filter("other", lambda x: F.length(F.rtrim(x["text"], F.lit("="))) >= LEAST_SYMBOLS)
    new = apart(long, F.col("found"))
    docs = scratch.store(docs.select(id_col, "found", tested(new).alias("other")))
    limits = least_bins(docs.select(F.inline("other")), false_share)

    def random(x: Column) -> Column:
        within = [(x["band"] == band) & (x["bin"] >= least) for band, least in limits.items()]
        return reduce(Column.__or__, within, F.lit(False)) & ~x["regular"]

    extra = F.transform(F.filter("other", random), lambda x: F.struct(x["start"].alias("start"), F.lit(3).alias("kind"), x["end"].alias("end")))
    return docs.select(id_col, "found", extra.alias("extra"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of all documents: counts by kind, all spans, and a digest of those found by form."""
    with Scratch(spark, "secrets") as scratch:
        found = find_secrets(read_table(spark, data_dir, "documents"), scratch)

        def count(kind: int) -> Column:
            return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("bigint")

        def joined(array: Column) -> Column:
            names = F.array(*map(F.lit, KINDS))
            return F.array_join(F.transform(array, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")

        return scratch.store(
            found.select(
                "doc_id",
                count(0).alias("n_assign"),
                count(1).alias("n_access"),
                count(2).alias("n_hex"),
                F.sha2(joined(F.col("found")).cast("binary"), 256).alias("base_sha256"),
                joined(F.array_sort(F.concat("found", "extra"))).alias("spans"),
            ),
            keep=True,
        )
