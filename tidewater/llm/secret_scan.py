"""Find secrets in texts, with a random forest that removes false positives.

Every unbroken run of 16 or more characters that keys are made of is a
candidate, and so is any value assigned to a credential's name, whatever its
length and characters.  Most are words, numbers or paths.  A random forest, trained
on findings that were labelled before, judges each by its length, how often
the kind of character changes, how much of it frequent words cover, whether it
stands in a path, and the words around it.  Everything runs in DataFrame
functions and Spark's own machine learning.

Where no findings have been labelled, the clear cases are labelled by rules
(:func:`known_label`).  Where only one kind of finding is known, there is
nothing to learn from, and those rules decide alone.

Null and empty texts have no candidates.  Repeated rows are each reported.  An
empty table has no secrets.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NEAR = 40
# Names stand alone, between underscores or digits, or as a capitalized part of a longer name.
NAME = (r"(?:(?<![A-Za-z])(?i:token|(?:api)?key|secret|passw(?:or)?d|pwd|credentials?|auth|bearer)"
        r"|(?<=[a-z])(?:Token|Key|Secret|Passw(?:or)?d|Pwd|Credentials?|Auth))(?![a-z])")
# The first, short look back spares most places the long one.
ASSIGNED = (r"(?<=[=:\s'\"])(?<=[=:]\s{0,3}['\"]?)(?<=" + NAME + r"\w{0,20}['\"]?\s{0,3}[=:]\s{0,3}['\"]?)"
            r"(?:(?<=\")[^\"\r\n]++(?=\")|(?<=')[^'\r\n]++(?=')|[^\s'\"=:][^\s'\"]*+)")
RUN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+={0,2}"
CANDIDATE = f"(?:{ASSIGNED}|{RUN})"
# Groups 1 to 3: the text before a candidate, the candidate, and the text after it.
MATCH = rf"(?s)(?={CANDIDATE})(?<=(\A.{{0,{NEAR - 1}}}|.{{{NEAR}}}))({CANDIDATE})(?=(.{{0,{NEAR}}}))"
KIND_CHANGE = r"[a-z](?![a-z])|[A-Z](?![A-Z])|[0-9](?![0-9])"
# Published key formats.
FORMATS = (r"^(A[KS]IA[0-9A-Z]{16}$|gh[opsur]_[A-Za-z0-9]{36}|github_pat_|glpat-|xox[abprs]-|[rs]k_live_"
           r"|AIza[A-Za-z0-9_-]{35}$|eyJ[A-Za-z0-9_-]{16})")
CREDENTIAL = (r"(?i)((token|key|secret|passw(or)?d|pwd|credentials?|auth)\w{0,20}['\"]?\s{0,3}[=:]\s{0,3}['\"]?"
              r"|\bbearer\s{1,3})$")
MIXED = r"[A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z]"
PATH = r"^/?[a-z_-]{3,}/"
FEATURES = ["length", "kind_changes", "digits", "variety", "dictionary", "in_path", "named", "assigned", "quoted"]


def candidates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per candidate: its document, its number within it, and the text just around it."""
    before, found, after = (F.regexp_extract_all(F.col("text"), F.lit(MATCH), F.lit(group)) for group in (1, 2, 3))
    return (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where(F.col("text").rlike(CANDIDATE))
            .select("doc_id", F.posexplode(F.arrays_zip(
                found.alias("candidate"), before.alias("before"), after.alias("after"))).alias("place", "match"))
            .select("doc_id", "place", "match.*"))


def known_label():
    """1 for a clear secret, 0 for a clear false positive, null for anything else.

    Published key formats, and mixed values that are assigned to a credential's
    name or follow ``Bearer``, are secrets.  Words, plain numbers and paths are not.
    """
    assigned, mixed = F.col("before").rlike(CREDENTIAL), F.col("candidate").rlike(MIXED)
    return (F.when(F.col("candidate").rlike(FORMATS) | (assigned & mixed), 1)
            .when(~assigned & (~mixed | F.col("candidate").rlike(PATH) | F.col("before").rlike(r"://[^\s:@?=]*$")), 0))


def frequent_words(docs: DataFrame, count: int = 2000, text: str = "text") -> list[str]:
    """The most frequent words of three to eight letters: a dictionary of bounded size."""
    words = F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"(?<![a-z])[a-z]{3,8}(?![a-z])"), F.lit(0))
    ranked = docs.select(F.explode(words).alias("word")).groupBy("word").count().orderBy(F.desc("count"), "word")
    return [r.word for r in ranked.limit(count).collect()]


def any_word(words: list[str]) -> str:
    """A pattern for the longest of some words that starts at a place, with common beginnings shared."""
    tree: dict = {}
    for word in words:
        node = tree
        for letter in word:
            node = node.setdefault(letter, {})
        node[""] = {}

    def pattern(node: dict) -> str:
        branches = [letter + pattern(rest) for letter, rest in sorted(node.items()) if letter]
        return f"(?:{'|'.join(branches)}){'?' * ('' in node)}" if branches else ""

    return pattern(tree) or "(?!)"


def with_features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """Append what the forest judges candidates by."""
    size = F.length("candidate")
    rest = F.length(F.regexp_replace(F.lower("candidate"), any_word(dictionary), ""))
    last, first = F.regexp_extract("before", r"(\S*)$", 1), F.regexp_extract("after", r"^(\S*)", 1)
    return found.withColumns({
        "length": size.cast("double"),
        "kind_changes": F.regexp_count("candidate", F.lit(KIND_CHANGE)) / size,
        "digits": F.regexp_count("candidate", F.lit("[0-9]")) / size,
        "variety": F.size(F.array_distinct(F.split("candidate", ""))) / size,
        "dictionary": 1 - rest / size,
        "in_path": (F.col("candidate").contains("/") | last.rlike(r"[/\\.@]$") | first.rlike(r"^[/\\.@]\w"))
        .cast("double"),
        "named": F.col("before").rlike(NAME).cast("double"),
        "assigned": F.col("before").rlike(r"[=:]\s*['\"]?$").cast("double"),
        "quoted": (F.col("before").rlike(r"['\"]$") & F.col("after").rlike(r"^['\"]")).cast("double"),
    })


def train(findings: DataFrame, dictionary: list[str], rows_per_label: int = 20_000, trees: int = 20,
          depth: int = 6) -> PipelineModel | None:
    """Fit the forest to candidates with a ``label`` (1: a secret, 0: a false positive).

    At most ``rows_per_label`` findings of each label are used, chosen by a
    hash.  Without findings of both labels there is no forest.
    """
    if findings.where("label in (0, 1)").select("label").distinct().count() < 2:
        return None
    order = [F.xxhash64("doc_id", "place", "candidate"), "doc_id", "place"]
    chosen = [findings.where(F.col("label") == label).orderBy(*order).limit(rows_per_label) for label in (0, 1)]
    rows = with_features(chosen[0].union(chosen[1]), dictionary).withColumn("label", F.col("label").cast("double"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(rows)


def find_secrets(found: DataFrame, model: PipelineModel | None, dictionary: list[str],
                 threshold: float = 0.5) -> DataFrame:
    """The candidates that the forest takes for secrets, with their ``score``."""
    if model is None:
        judged = found.withColumn("score", F.coalesce(known_label(), F.lit(0)).cast("double"))
    else:
        judged = model.transform(with_features(found, dictionary)).withColumn(
            "score", vector_to_array("probability")[1])
    return judged.where(F.col("score") >= threshold).select(
        "doc_id", "place", "candidate", "before", "after", "score")


def masked(secrets: DataFrame) -> DataFrame:
    """Findings that can be passed on: the start of each secret, its length and digest, without its surroundings."""
    shown = F.least(F.lit(4), F.floor(F.length("candidate") / 4)).cast("int")
    return secrets.select(
        "doc_id", "place", F.concat(F.col("candidate").substr(F.lit(1), shown), F.lit("***")).alias("secret"),
        F.length("candidate").alias("length"), F.sha2("candidate", 256).alias("secret_sha256"), "score")
