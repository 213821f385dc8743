"""Secret scanning: pattern candidates, confirmed by a random forest.

A wide pattern finds everything that may be a credential, with the words
before it.  Most of that is harmless: card numbers, long words, checksums.  A
random forest trained on labelled findings removes those, from the length, the
changes between kinds of characters, the share covered by dictionary words,
and whether a path or a telling name stands before the value.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from lakeshore.llm.scratch import Scratch

VALUE = r"[A-Za-z0-9+/_\-]{16,}"
CREDENTIAL_NAMES = r"(?i)(token(?!i[sz])|secret(?!ar)|passw|api.?key|private.?key|credential|auth(?!or(?!i[sz]))|bearer)"
# A credential's name and an assignment sign.  The sign is looked for first, as few words have one.
ASSIGNED = (
    r"(?=(?:(?i:api|private) )?+[\w.\-]++[\"']?+\s{0,3}+[=:])(?=[\w.\- ]*?" + CREDENTIAL_NAMES.replace("(?i)(", "(?i:") + r")"
    r"(?:(?i:api|private) )?+[\w.\-]++[\"']?+\s{0,3}+[=:]{1,2}+>?+\s{0,3}+(?:(?i:bearer|basic)\s{1,3}+)?+[\"']?+"
)
# What is assigned to it may be short and have any characters.  It ends at its
# closing quote or a space; plain values also end before closing punctuation.
ASSIGNED_VALUE = (
    r"(?:[A-Za-z0-9+/_\-]{6,}+(?=[\"'`=,;.:!?)\]}>]*+(?:\s|$))|(?<=\")[^\s\"]{6,}+|(?<=')[^\s']{6,}+|(?<![\"'])\S{6,}+)"
)
# Any other name.  A long word is a name only before an assignment sign, otherwise a value itself.
NAMED = r"(?:[A-Za-z_.\-]{1,15}+|[A-Za-z_.\-]++(?=[\"'\s]{0,4}+[=:](?!=)))[\"'\s=:]{1,5}+"
# Names are tried only at their own start, without backtracking, so that long dotted words are read once.
CANDIDATE = rf"(?<![A-Za-z0-9+/_\-])(?:(?<![\w.\-])(?:{ASSIGNED}{ASSIGNED_VALUE}|{NAMED}{VALUE})|{VALUE})"
BEFORE = rf"^(?:{ASSIGNED}(?={ASSIGNED_VALUE}$)|{NAMED}(?={VALUE}$))"
# Words, also joined ones as in paths and titles; numbers; UUIDs; dotted names, calls and subscripts in code.
ORDINARY = (
    r"^(?:[A-Za-z]?[a-z]++(?:[_/\-]++[A-Za-z]?[a-z]++)*+[0-9]{0,2}|[0-9.,:%/\-]++|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|[A-Za-z_]++(?:\.[A-Za-z_]++)++[,;)]*+|[A-Za-z_]++(?:\.[A-Za-z_]++)*+[(\[].*[)\]][,;]?)$"
)
CHECKSUM_NAMES = r"(?i)(sha\d*|md5|checksum|digest|commit|etag|uuid|revision|card|order)"
# Parts of words that names and paths are made of, but random keys are not.
DICTIONARY = (
    "about", "account", "after", "before", "build", "class", "client", "config", "content", "data", "default", "document", "example", "file", "function",
    "image", "index", "info", "input", "item", "label", "library", "line", "list", "local", "main", "module", "name", "number", "object", "option", "other",
    "output", "page", "path", "place", "print", "project", "public", "report", "result", "right", "sample", "script", "search", "server", "service",
    "session", "source", "state", "static", "string", "system", "table", "template", "test", "text", "time", "title", "type", "update", "user", "value",
    "version", "view", "window", "word", "work", "ing", "tion", "ment", "ness", "able", "the", "and",
)
# Labelled findings that training reads at most; chosen by hash.
TRAINING_FINDINGS = 20_000
TREES = 20
DEPTH = 6
SEED = 11
MASK = "[secret]"
FEATURES = ["length", "digits", "capitals", "changes", "kinds", "dictionary", "path", "symbols", "ordinary", "credential_name", "checksum_name"]

# Made-up findings that start off every training set, so that both labels exist.
STARTERS = (
    ('token = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432', 1.0),
    ('api_key: "Zx81kQp07LmN44vTr92WbYc3', 1.0),
    ("secret=u7Yt5Re3Wq1As9Df8Gh6Jk4L", 1.0),
    ("password: hG72kd93JsLq01ZmXn48", 1.0),
    ("password = k7#Rw!2q", 1.0),
    ('db_password: "t4%Lm9$x"', 1.0),
    ("passwd=Vb83kd1", 1.0),
    ("Qm4Zt81LkWp07NvXc93RbYs2", 1.0),
    ("wT5/kR8pLq2+Zx7NvB3mJc9Hd4Gf6Sa1Ye0UiOoP", 1.0),
    ("card 4000123412341234", 0.0),
    ("commit 0a1b2c3d4e5f60718293a4b5c6d7e8f901234567", 0.0),
    ("see documentationserviceconfiguration", 0.0),
    ("path /static/images/template/default-title", 0.0),
    ("password: required", 0.0),
    ("Token: Optional", 0.0),
)


def features(candidate: Column) -> list[Column]:
    before = F.regexp_extract(candidate, BEFORE, 0)
    value = F.right(candidate, F.length(candidate) - F.length(before))
    length = F.length(value).cast("double")
    known = F.regexp_replace(F.lower(value), "|".join(sorted(DICTIONARY, key=len, reverse=True)), "")
    changes = F.regexp_count(value, F.lit(r"(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]"))
    kinds = sum(value.rlike(kind).cast("double") for kind in ("[a-z]", "[A-Z]", "[0-9]"))
    numbers = [
        length, F.regexp_count(value, F.lit("[0-9]")) / length, F.regexp_count(value, F.lit("[A-Z]")) / length, changes / length, kinds,
        1 - F.length(known) / length, F.regexp_count(value, F.lit("/")).cast("double"),
        F.regexp_count(value, F.lit(r"[!-~&&[^A-Za-z0-9+/_\-]]")) / length, value.rlike(ORDINARY).cast("double"),
        before.rlike(CREDENTIAL_NAMES).cast("double"), before.rlike(CHECKSUM_NAMES).cast("double"),
    ]
    return [value.alias("value"), before.alias("before"), *[n.alias(name) for n, name in zip(numbers, FEATURES, strict=True)]]


def find_candidates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per candidate: ``doc_id, row_key, number``, its value and features.

    ``row_key`` hashes id and text.  NULL and empty texts have no candidates.
    """
    found = F.posexplode(F.regexp_extract_all(F.col(text_column), F.lit(CANDIDATE), F.lit(0)))
    rows = docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(id_column, text_column).alias("row_key"), found.alias("number", "candidate"))
    return rows.select("doc_id", "row_key", "number", *features(F.col("candidate")))


def label_findings(candidates: DataFrame) -> DataFrame:
    """Candidates whose surroundings settle what they are, with ``label``.

    A value of mixed characters given to a credential name is a secret.  So is
    a long one wherever it stands, so each also counts once without its name.
    A checksum by name, a plain number and plain words are none.  The rest has
    no label and is left out.
    """
    plain = (F.col("ordinary") == 1) | ((F.col("kinds") <= 1) & (F.col("symbols") == 0))
    label = F.when((F.col("credential_name") == 1) & ~plain & (F.col("kinds") >= 2), 1.0).when((F.col("checksum_name") == 1) | plain, 0.0)
    labelled = candidates.withColumn("label", label).where("label IS NOT NULL")
    nameless = labelled.where(F.col("label") == 1).where(F.col("value").rlike(f"^{VALUE}$"))
    return labelled.unionByName(nameless.withColumns({"before": F.lit(""), "credential_name": F.lit(0.0), "checksum_name": F.lit(0.0)}))


def starter_findings(spark: SparkSession) -> DataFrame:
    rows = F.explode(F.array(*[F.struct(F.lit(text).alias("candidate"), F.lit(label).alias("label")) for text, label in STARTERS]))
    return spark.range(1).select(rows.alias("row")).select(*features(F.col("row.candidate")), "row.label")


def train_secret_forest(findings: DataFrame, most: int = TRAINING_FINDINGS) -> RandomForestClassificationModel:
    """A forest from labelled findings, at most about ``most`` of them by hash."""
    share = min(1.0, most / max(1, findings.count()))
    chosen = findings.where(F.pmod(F.xxhash64("value", "before"), F.lit(1 << 20)) < int(share * (1 << 20)))
    labelled = chosen.select(*FEATURES, "label").unionByName(starter_findings(findings.sparkSession).select(*FEATURES, "label"))
    forest = RandomForestClassifier(featuresCol="vector", labelCol="label", numTrees=TREES, maxDepth=DEPTH, seed=SEED)
    return forest.fit(VectorAssembler(inputCols=FEATURES, outputCol="vector").transform(labelled))


def judge_candidates(candidates: DataFrame, model: RandomForestClassificationModel) -> DataFrame:
    """The candidates with ``probability`` and ``is_secret``."""
    scored = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="vector").transform(candidates))
    chance = vector_to_array("probability")[1]
    return scored.select(*candidates.columns, chance.alias("probability"), (chance >= 0.5).alias("is_secret"))


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All candidates of the documents, judged by a forest that learns from them.

    Every text is searched once; the candidates are written and read back.
    """
    candidates = Scratch(docs.sparkSession, "secrets").save(find_candidates(docs, id_column, text_column))
    return judge_candidates(candidates, train_secret_forest(label_findings(candidates)))


def redact_secrets(docs: DataFrame, secrets: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The input rows with every confirmed secret of the row's text masked."""
    values = secrets.where("is_secret").groupBy("row_key").agg(F.array_sort(F.collect_set("value"), lambda a, b: F.length(b) - F.length(a)).alias("_secret_values"))
    joined = docs.withColumn("_row_key", F.xxhash64(id_column, text_column)).join(values.withColumnRenamed("row_key", "_row_key"), "_row_key", "left")
    masked = F.aggregate("_secret_values", F.col(text_column), lambda text, value: F.replace(text, value, F.lit(MASK)))
    return joined.withColumn(text_column, F.coalesce(masked, F.col(text_column))).select(docs.columns)
