"""Scanning texts for secrets: known forms, and strings that pass tests of randomness.

Known forms are assigned passwords and tokens, access keys and long hexadecimal
numbers.  Any other long run of letters and digits is put to a battery of tests
for the encoding it seems to have: is its alphabet used evenly, do high and low
symbols alternate as in a random sequence, and is a symbol independent of the one
before it.  Long ordinary words of the same corpus show which results ordinary
text gives at each length; the share of false finds is held down against them.
Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from herdbook.llm.common import read_corpus
from herdbook.runtime import checkpointed

ASSIGN = r"""((?i)password|passwd|secret|token|api_?key(?-i))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Runs end where their letters do, so a run that is too short hides no longer one.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
#: What the battery looks at: unbroken text of at least this many symbols.
LEAST_SYMBOLS = 20
RUN = r"[A-Za-z0-9+/_=-]{%d,}" % LEAST_SYMBOLS
#: Ordinary words have no digit, and no capital after a small letter.
UNUSUAL = "[0-9]|[a-z][A-Z]"
KINDS = ("assign", "access", "hex", "random")
FALSE_SHARE = 0.05
_STEPS = 40

_HEX, _BASE32 = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def _spans(text: Column, pattern: str, found: Column, kept: Column, word: bool = False) -> Column:
    """Where the matches ``found`` stand in ``text``, in code points, for those whose flag in ``kept`` holds.

    The text between matches gives their distances.
    """
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"), kept.alias("kept"))
    empty = F.array().cast("array<struct<start:long,stop:long" + (",word:string" if word else "") + ">>")

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + F.length(step["gap"])
        stop = start + F.length(F.coalesce(step["match"], F.lit("")))
        fields = [start.alias("start"), stop.alias("stop")] + ([step["match"].alias("word")] if word else [])
        more = F.when(step["kept"], F.concat(done["spans"], F.array(F.struct(*fields)))).otherwise(done["spans"])
        return F.struct(stop.alias("at"), more.alias("spans"))

    walked = F.aggregate(steps, F.struct(F.lit(0).cast("long").alias("at"), empty.alias("spans")), add, lambda done: done["spans"])
    return F.when(F.size(found) > 0, walked).otherwise(empty)


def find_known(docs: DataFrame) -> DataFrame:
    """``docs`` without its text, with the spans of each known form and the runs to be tested."""
    names = [name for name in docs.columns if name != "text"]
    text = F.col("text")
    every = lambda pattern, group=0: F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    found = (docs.select(*names, F.coalesce(text.cast("string"), F.lit("")).alias("text"))
             .withColumns({"_assign": every(ASSIGN), "_values": every(ASSIGN, 2), "_access": every(ACCESS), "_hex": every(HEX),
                           "_runs": every(RUN)}))
    always = lambda column: F.transform(column, lambda x: F.lit(True))
    long_enough = F.transform("_values", lambda x: F.length(x) >= 12)
    return found.select(
        *names, _spans(text, ASSIGN, F.col("_assign"), long_enough).alias("assign"),
        _spans(text, ACCESS, F.col("_access"), always("_access")).alias("access"),
        _spans(text, HEX, F.col("_hex"), always("_hex")).alias("hex"),
        _spans(text, RUN, F.col("_runs"), always("_runs"), word=True).alias("runs"))


def _tail(z: Column) -> Column:
    """The chance of a standard normal value above ``z``, by its logistic approximation."""
    return 1 / (1 + F.exp(F.greatest(F.lit(-600.0), F.least(F.lit(600.0), 0.07056 * z * z * z + 1.5976 * z))))


def randomness(word: Column) -> Column:
    """How well ``word`` fits a random sequence in its encoding: a combined p-value, near 0 for ordinary text."""
    hexadecimal = word.rlike(r"^([0-9a-f]+|[0-9A-F]+)$")
    base32 = word.rlike(r"^[A-Z2-7]+=*$")
    plain = F.when(hexadecimal, F.lower(word)).otherwise(F.translate(word, "-_=", "+/"))
    alphabet = F.when(hexadecimal, _HEX).when(base32, _BASE32).otherwise(_BASE64)
    size, n = F.length(alphabet).cast("double"), F.length(plain).cast("double")
    uses = F.transform(F.split(alphabet, ""), lambda s: F.when(s == "", 0.0).otherwise(
        (F.length(plain) - F.length(F.replace(plain, s, F.lit("")))).cast("double")))
    squares = F.aggregate(uses, F.lit(0.0), lambda total, x: total + x * x)
    uneven = (size / n * squares - n - (size - 1)) / F.sqrt(2 * (size - 1))

    # Symbols as numbers around 0, half of them above it.
    codes = F.transform(F.filter(F.split(plain, ""), lambda s: s != ""), lambda s: F.call_function("instr", alphabet, s) - 0.5 - size / 2)
    start = F.struct(*[F.lit(0.0).alias(x) for x in ("last", "high", "turns", "squares", "products")])
    walked = F.aggregate(codes, start, lambda t, x: F.struct(
        x.alias("last"), (t["high"] + F.when(x > 0, 1.0).otherwise(0.0)).alias("high"),
        (t["turns"] + F.when(x * t["last"] < 0, 1.0).otherwise(0.0)).alias("turns"),
        (t["squares"] + x * x).alias("squares"), (t["products"] + x * t["last"]).alias("products")))
    expected = 2 * walked["high"] * (n - walked["high"]) / n
    spread = F.sqrt(F.greatest(F.lit(0.25), expected * (expected - 1) / (n - 1)))
    turns = F.abs(walked["turns"] - expected) / spread
    serial = F.abs(walked["products"] / walked["squares"]) * F.sqrt(n)
    # Turns and serial products both tell of the order, so the worse of the two stands for both.
    order = F.least(F.lit(1.0), 4 * _tail(F.greatest(turns, serial)))
    tails = [_tail(uneven), order]
    # Fisher's combination of two tests has a closed form.
    x = -sum((F.log(F.greatest(F.lit(1e-250), p)) for p in tails), F.lit(0.0))
    return F.exp(-x) * (1 + x)


def random_runs(found: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """(row, start, stop) of the runs in ``found`` (row, runs) that look random.

    Runs shaped like words (see UNUSUAL) show how often ordinary text fits as
    well.  For each class of lengths a run is kept if, among all runs
    that fit as well or better, the expected share of ordinary ones is at most
    ``false_share``.  Too few ordinary runs cannot show such a share: then the
    runs' own p-values decide, and a run is kept unless the Benjamini-Hochberg
    procedure rejects that it is random or the ordinary runs there are fit as well.
    """
    runs = found.select("row", F.explode("runs").alias("run")).select("row", "run.*")
    tested = checkpointed(runs.select(
        "row", "start", "stop", F.col("word").rlike(UNUSUAL).alias("mixed"),
        F.least(F.lit(8), F.floor(F.log2(F.length("word") / LEAST_SYMBOLS) * 2)).cast("int").alias("class"),
        F.floor(-F.log10(F.greatest(F.lit(1e-200), randomness(F.col("word")))) * 4).cast("int").alias("misfit"))
        .withColumn("misfit", F.least(F.lit(_STEPS), F.greatest(F.lit(0), "misfit"))))
    steps = tested.groupBy("class", "misfit").agg(F.count_if("mixed").alias("mixed"), F.count_if(~F.col("mixed")).alias("plain"))
    upto = Window.partitionBy("class").orderBy("misfit")
    whole = Window.partitionBy("class")
    from_here = Window.partitionBy("class").orderBy(F.desc("misfit"))
    # One row per class and step at most.  The 1 keeps a class with few ordinary words careful.
    ordinary = lambda more: (F.sum("plain").over(upto) + more) / F.greatest(F.lit(1), F.sum("plain").over(whole) + more)
    share = lambda more: ordinary(more) * F.sum("mixed").over(whole) / F.greatest(F.lit(1), F.sum("mixed").over(upto))
    # A step's p-values are at most 10^(-misfit / 4).
    rejected = F.pow(F.lit(10.0), -F.col("misfit") / 4) * F.sum("mixed").over(whole) <= false_share * F.sum("mixed").over(from_here)
    judged = (steps.withColumns({"careful": share(1), "seen": share(0), "rejected": F.when(rejected, F.col("misfit"))})
              .withColumn("rejected", F.coalesce(F.min("rejected").over(whole), F.lit(_STEPS + 1))))
    fits = (F.col("careful") <= false_share) | (F.col("seen") <= false_share) & (F.col("misfit") < F.col("rejected"))
    limits = judged.where(fits).groupBy("class").agg(F.max("misfit").alias("limit"))
    return tested.where("mixed").join(F.broadcast(limits), "class").where("misfit <= limit").select("row", "start", "stop")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` without its text, with ``secrets``: an array of (start, kind, stop), in order.

    Positions are code points, the end exclusive; kind is an index of KINDS.
    Known forms may overlap each other; a random run is listed only where no
    known form is.  A null text has no secrets; repeated rows are kept.
    """
    names = [name for name in docs.columns if name not in ("text", "secrets")]
    own = docs.select(F.struct(*names).alias("kept"), "text", F.monotonically_increasing_id().alias("row"))
    found = checkpointed(find_known(own))
    more = random_runs(found).groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("random"))
    known = F.concat("assign", "access", "hex")
    fresh = F.filter(F.coalesce("random", F.array().cast("array<struct<start:long,stop:long>>")),
                     lambda r: ~F.exists(known, lambda k: (k["start"] < r["stop"]) & (r["start"] < k["stop"])))
    kind = lambda column, k: F.transform(column, lambda s: F.struct(s["start"].alias("start"), F.lit(k).alias("kind"), s["stop"].alias("stop")))
    spans = F.concat(*[kind(F.col(name), k) for k, name in enumerate(KINDS[:3])], kind(fresh, 3))
    return found.join(more, "row", "left").select("kept.*", F.array_sort(spans).alias("secrets"))


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in its texts replaced by ``mark``; overlapping ones count as one."""
    row = docs.select("*", F.struct(*docs.columns).alias("_row"))
    marked = scan_secrets(row.select("_row", "text"))
    text = F.col("_row.text")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))
    walked = F.aggregate("secrets", start, lambda t, s: F.when(s["stop"] <= t["at"], t).otherwise(F.struct(
        s["stop"].alias("at"),
        F.when(s["start"] < t["at"], t["text"]).otherwise(
            F.concat(t["text"], F.substring(text, (t["at"] + 1).cast("int"), (s["start"] - t["at"]).cast("int")), F.lit(mark))).alias("text"))))
    clean = F.concat(walked["text"], F.substring(text, (walked["at"] + 1).cast("int"), F.length(text)))
    return marked.select(*[F.when(F.size("secrets") > 0, clean).otherwise(text).alias(c) if c == "text" else F.col(f"_row.{c}").alias(c)
                           for c in docs.columns])


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["stop"])), ",")


def scan_secrets_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets of every document, counted and listed."""
    found = scan_secrets(read_corpus(spark, sf_dir, "documents").select("doc_id", "text"))
    count = lambda k: F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(_listed(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))
