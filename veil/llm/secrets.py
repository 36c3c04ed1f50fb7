"""Finding secrets in texts: candidates by their form, and a random forest that removes false positives.

Everything runs on built-in functions. A candidate is any long run of the characters of keys with a digit or a known
beginning, wherever it stands in a word, and any value that a secret word and a sign name, such as password=... The forest looks at its length, how often neighbouring characters change class,
how much of it is dictionary words, where the document comes from and which words stand around it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.sources.store import new_run_dir, write_and_reread

KEY_CHARACTERS = r"A-Za-z0-9_+/\-"
ISSUED = "AKIA|ASIA|AIza|gh[pousr]_|glpat-|sk_live_|sk-|xox[abprs]-|eyJ"  # how well-known issuers begin their keys
RUN = rf"(?<![{KEY_CHARACTERS}])(?=[A-Za-z_+/\-]*[0-9]|{ISSUED})[{KEY_CHARACTERS}]{{12,}}+={{0,2}}"

# What stands for a value in code and in descriptions of settings.
NO_VALUE = (
    r"(?i)^(none|null|nil|true|false|required|optional|string|str|text|bytes|int|undefined|empty|missing|invalid|expired|hidden|"
    r"redacted|\*+|x+|\.+|<.*|\[.*|\{.*|\$.*|%.*|.*\(.*|(os|process|env|self|this|config|settings|args|request)\..*)$"
)

# Words that speak for a secret when they stand before it (or a user's name in an address), words that speak for another
# meaning, and words found in placeholders and names.
SECRET_WORDS = "password|passwd|pwd|secret|token|api_?key|access_?key|private_?key|credential|auth|bearer|://[^\\s/@]*:$"
OTHER_WORDS = "commit|revision|sha1|sha256|md5|checksum|digest|etag|uuid|guid|order|invoice|version|build|hash"
DICTIONARY = (
    "example|sample|placeholder|change|dummy|your|here|test|user|name|account|service|controller|manager|config|default|"
    "password|token|secret|value|string|request|response|handler|client|server|index|table|report|image|video|page"
)
TEST_PATHS = "test|example|sample|fixture|docs?/|mock|tutorial"

FEATURES = [
    "length", "transitions", "dictionary", "digits", "capitals", "repeats", "test_path", "secret_word", "other_word",
    "known_prefix", "hex", "dashes", "named", "signs", "lower_case", "no_value",
]
# A value is named when a secret word and a sign stand right before it. In quotes it is all between them; otherwise it ends
# at a blank or quote, at closing signs before one, or where the next name begins.
NAME = (
    r"(?i:passw(?:or)?d|passphrase|pwd|secret|token|api_?key|access_?key|private_?key|credentials?|auth(?!or)|bearer)"
    r"[\w\-]{0,24}\\?[\"']?[ \t]{0,3}(?::=|=>|[=:])[ \t]{0,3}"
)
# Closing signs are looked through from the first of a run only, as the others end at the same place.
ENDS = (
    r"(?:[\s\"'\\]|$|(?<![&;,.)\]}])(?<![^=]>)[&;,.)\]}>]++(?:[\s\"'\\]|$)|[&;,][\w.\-]*+[=:]|</?[A-Za-z])"
)
NAMED = (
    rf"(?<=[=:>\s\"'])(?<=(?:[=:]|=>)[ \t]{{0,3}}\\?[\"']?)(?:"
    rf"(?<={NAME}\\\")(?:(?!\\\")[^\n])++(?=\\\")"
    rf"|(?<={NAME}\")(?:[^\"\\\n]|\\.)++(?=\")"
    rf"|(?<={NAME}')(?:[^'\\\n]|\\.)++(?=')"
    rf"|(?<={NAME}[\"']?)(?![\"'])(?:(?!{ENDS})\S)++)"
)
CANDIDATE = f"(?:{NAMED}|{RUN})"

# The text since the candidate before, the candidate, and what follows it. \G keeps a long text without further candidates
# from being searched again from each of its characters.
FIND = rf"(?s)\G(.*?)({CANDIDATE})(?=(.{{0,40}}))"


def candidates(docs: DataFrame) -> DataFrame:
    """doc_id, value, path and the text around every candidate."""
    path = F.col("source") if "source" in docs.columns else F.lit("")
    texts = docs.select("doc_id", "text", F.coalesce(path.cast("string"), F.lit("")).alias("path"))
    return find_in(texts.filter(F.col("text").rlike(CANDIDATE)))


def find_in(texts: DataFrame) -> DataFrame:
    """A row for every candidate in `text`: value, before, after and the other columns of `texts`."""
    others = [c for c in texts.columns if c != "text"]
    group = lambda i: F.regexp_extract_all("text", F.lit(FIND), F.lit(i))
    found = texts.select(*others, group(1).alias("lead"), group(2).alias("value"), group(3).alias("after"))
    none = F.array(F.lit(""))
    at = F.arrays_zip("lead", "value", "after", F.concat(none, "lead").alias("lead0"), F.concat(none, "value").alias("value0"))
    found = found.select(*others, F.explode(F.filter(at, lambda x: x["value"].isNotNull())).alias("at"))
    # Where no word stands between two candidates, what is said before the first holds for both.
    lead = F.right("at.lead", F.lit(80))
    before = F.when(lead.rlike("[A-Za-z]"), lead).otherwise(F.concat(F.right("at.lead0", F.lit(80)), "at.value0", lead))
    last_words = F.substring_index(F.regexp_replace(before, r"\s+", " "), " ", -3)
    return found.select(*others, "at.value", last_words.alias("before"), "at.after")


def _share(pattern: str, text: str = "value") -> Column:
    """The share of a text's characters that matches of the pattern take."""
    left = F.length(F.regexp_replace(text, pattern, ""))
    return 1 - left / F.greatest(F.length(text), F.lit(1))


def with_features(found: DataFrame) -> DataFrame:
    near = F.lower("before")
    boundaries = r"(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[a-z0-9])|(?<=[0-9])(?=[A-Za-z])"
    flag = lambda condition: condition.cast("double")
    return found.withColumns(
        {
            "length": F.length("value").cast("double"),
            "transitions": (F.size(F.split("value", boundaries)) - 1) / F.length("value"),
            "dictionary": _share(f"(?i){DICTIONARY}"),
            "digits": _share("[0-9]"),
            "capitals": _share("[A-Z]"),
            "repeats": _share(r"(.)\1{2,}"),
            "test_path": flag(F.lower("path").rlike(TEST_PATHS)),
            "secret_word": flag(near.rlike(SECRET_WORDS)),
            "other_word": flag(near.rlike(OTHER_WORDS)),
            "known_prefix": flag(F.col("value").rlike(f"^({ISSUED})")),
            "hex": flag(F.col("value").rlike("^[0-9a-f]+$")),
            "dashes": _share("[-_/]"),
            "named": flag(F.col("before").rlike(NAME + r"\\?[\"']?$")),
            "signs": _share(r"[^A-Za-z0-9\s]"),
            "lower_case": flag(F.col("value").rlike(r"^[\p{Lu}]?[\p{Ll}\s]+$")),
            "no_value": flag(F.col("value").rlike(NO_VALUE)),
        }
    )


def labelled_findings(docs: DataFrame, documents: int = 1_500) -> DataFrame:
    """Labelled findings to start from: made-up keys and made-up harmless strings between words of the documents.

    Takes the first words of at most `documents` documents. Columns: text, path and is_secret.
    """
    some = docs.select("doc_id", "text").orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    word = lambda i: F.coalesce(F.get(F.split(F.substring("text", 1, 400), r"[^\p{L}]+"), F.lit(i)), F.lit("word"))
    seed = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    made = lambda salt: F.sha2(F.concat(F.lit(salt), seed), 256)
    mixed = lambda salt: F.regexp_replace(F.base64(F.unhex(made(salt))), "[+/=]", "x")
    one_of = lambda words, salt: F.element_at(
        F.array(*map(F.lit, words)), (F.pmod(F.xxhash64(F.lit(salt), seed), F.lit(len(words))) + 1).cast("int")
    )
    capitals = lambda salt: F.upper(F.translate(F.substring(mixed(salt), 1, 16), "01", "AZ"))
    digits = lambda salt: F.translate(made(salt), "abcdef", "123456")
    name = lambda salt: one_of(["password=", "secret=", "token: ", "pwd = ", "api_key=", "password: ", "auth_token="], salt)
    secrets = [
        (word(1), F.concat(one_of(["password=", "secret=", "api_key=", "pwd:", "token="], 1), F.substring(made("a"), 1, 18))),
        (one_of(["token =", "secret =", "api_key:", "Bearer", "password is"], 2), F.concat(F.lit('"'), F.substring(made("b"), 1, 40), F.lit('"'))),
        (one_of(["access_key", "auth:", "credential"], 3), F.substring(mixed("c"), 1, 32)),
        (word(2), F.concat(F.lit("AKIA"), capitals("d"))),
        (word(3), F.concat(one_of(["ghp_", "sk_live_", "glpat-", "AIza"], 4), F.substring(mixed("e"), 1, 32))),
        (word(1), F.concat(name("j"), F.lower(word(4)), F.substring(digits("j"), 1, 2))),
        (word(2), F.concat(name("k"), F.initcap(word(5)), one_of(["!", "#", "$", "@", "%"], 10), F.substring(mixed("k"), 1, 6))),
        (word(3), F.concat(name("l"), F.translate(F.substring(mixed("l"), 1, 18), "0123456789", "qZtKpLmXvR"))),
        (word(1), F.concat(name("m"), F.substring(mixed("m"), 1, 8))),
        (word(2), F.concat(name("n"), F.lit('"'), F.concat_ws(" ", word(4), word(5), F.substring(digits("n"), 1, 2), word(6)), F.lit('"'))),
    ]
    harmless = [
        (one_of(["commit", "sha256", "etag", "revision", "checksum"], 5), F.substring(made("f"), 1, 40)),
        (one_of(["order", "uuid", "id", "build"], 6), F.regexp_replace(F.substring(made("g"), 1, 32), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")),
        (word(1), F.translate(F.substring(made("h"), 1, 16), "abcdef", "123456")),
        (word(2), F.concat(one_of(["password=changeme", "token=your-token-here-", "api_key=example-value-", "AKIAEXAMPLETEST"], 7), F.lit("123456"))),
        (word(3), F.concat(word(4), word(5), one_of(["Controller", "Handler", "Service", "Manager"], 8), F.lit("V2"))),
        (word(2), F.concat_ws("-", word(4), word(5), word(6), F.lit("2024"))),
        (one_of(["password", "token", "secret"], 9), F.concat(F.lit("xxxxxxxxxxxx"), F.substring(made("i"), 1, 1), F.lit("0000"))),
        (word(1), F.concat(name("o"), F.lower(word(4)))),
        (word(2), F.concat(name("p"), F.initcap(word(5)))),
        (word(3), F.concat(name("q"), one_of(["None", "null", "required", "string", "${TOKEN}", "os.environ", "getpass()", "****", "<hidden>"], 11))),
        (word(1), F.concat(name("r"), F.lit('"'), F.concat_ws(" ", word(4), word(5), word(6)), F.lit('"'))),
    ]
    rows = [(before, value, label) for label, kinds in ((1.0, secrets), (0.0, harmless)) for before, value in kinds]
    made_up = F.array(
        *[F.struct(F.concat_ws(" ", b, v, word(7)).alias("text"), F.lit(label).alias("is_secret")) for b, v, label in rows]
    )
    return some.select(F.explode(made_up).alias("row"), F.lit("").alias("path")).select("row.*", "path")


def train_filter(findings: DataFrame, trees: int = 24, depth: int = 7) -> PipelineModel:
    """A random forest from labelled findings (text, path, is_secret as 0 or 1)."""
    rows = with_features(find_in(findings)).select(*FEATURES, "is_secret")
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="is_secret", numTrees=trees, maxDepth=depth, featureSubsetStrategy="5", seed=5
    )
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(rows)


def scan(docs: DataFrame, model: PipelineModel | None = None, secret_from: float = 0.5) -> DataFrame:
    """Every candidate of `docs` (doc_id, text, and source if there is one) with its verdict.

    Columns: doc_id, value, occurrences, probability and is_secret. A value that occurs again in a document has one row,
    with the highest probability of its places. NULL and empty texts have no candidates; an empty table gives no rows;
    further columns are left out. Without a model, one is trained on `labelled_findings`.
    """
    if model is None:
        if docs.select("doc_id").isEmpty():
            return docs.sparkSession.createDataFrame(
                [], "doc_id long, value string, occurrences long, probability double, is_secret boolean"
            )
        model = train_filter(labelled_findings(docs))
    judged = model.transform(with_features(candidates(docs)))
    probability = vector_to_array("probability")[1]
    return (
        judged.select("doc_id", "value", probability.alias("probability"))
        .groupBy("doc_id", "value")
        .agg(F.count("*").alias("occurrences"), F.max("probability").alias("probability"))
        .select("doc_id", "value", "occurrences", "probability", (F.col("probability") >= secret_from).alias("is_secret"))
    )


def _masked(text: Column, value: Column, mask: str) -> Column:
    """Long values are masked wherever they occur, shorter ones where they stand alone, and plain words and short numbers,
    which mean something else in other places, after their name only."""
    quoted = F.concat(F.lit(r"\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    alone = F.concat(F.lit(r"(?<![\p{L}\p{N}])"), quoted, F.lit(r"(?![\p{L}\p{N}])"))
    named = F.concat(F.lit(rf"(?<={NAME}\\?[\"']?)"), quoted, F.lit(r"(?![\p{L}\p{N}])"))
    told = value.rlike(r"[^\p{L}\s]") & (F.length(value) >= 6)
    pattern = F.when(told, alone).otherwise(named)
    literal = F.lit(mask.replace("\\", r"\\").replace("$", r"\$"))
    return F.when(F.length(value) >= 12, F.replace(text, value, F.lit(mask))).otherwise(F.regexp_replace(text, pattern, literal))


def redact_secrets(docs: DataFrame, model: PipelineModel | None = None, mask: str = "[secret]") -> DataFrame:
    """`docs` with every secret in `text` replaced by `mask`; n_chars, if there is one, follows the new text."""
    found = scan(docs, model).filter("is_secret").groupBy("doc_id").agg(F.collect_set("value").alias("values"))
    # Stored first, so the join knows how few they are and needn't shuffle the texts. Longer values go first, as one
    # may be part of another.
    values = F.reverse(F.array_sort(F.transform("values", lambda v: F.struct(F.length(v).alias("n"), v.alias("v")))))
    found = found.select(F.col("doc_id").alias("__id"), values.alias("__secrets"))
    found = write_and_reread(found, f"{new_run_dir(docs.sparkSession, 'secrets')}/found")
    joined = docs.join(found, F.col("doc_id") == F.col("__id"), "left")
    clean = F.aggregate("__secrets", F.col("text"), lambda text, s: _masked(text, s["v"], mask))
    changed = {"text": F.when(F.col("__secrets").isNull(), F.col("text")).otherwise(clean)}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("__secrets").isNull(), F.col("n_chars")).otherwise(F.length(clean))
    return joined.withColumns(changed).select(*docs.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of the whole documents table. Values appear by their length and digest only."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return scan(docs).select(
        "doc_id", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"), "occurrences",
        "probability", "is_secret",
    )
