"""Secret scan: candidate strings, with a random forest that removes false positives."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CANDIDATE = r"[A-Za-z0-9+/=_.@\-]{15,}[A-Za-z0-9+/=_@\-]"
SHORTEST = 16
CREDENTIAL_NAMES = r"(?i)(token|secret|passw(or)?d|api[ _\-]?key|access[ _\-]?key|private[ _\-]?key|credential|auth(?!or(?!i))|bearer)"
ASSIGNED = CREDENTIAL_NAMES + r"[\w\-]*[\"'\\]*\s*(=|:|=>)\s*[\"'\\]*$"
BEARER = r"(?i)\b(bearer|authorization[\"'\\]*\s*:\s*[\"'\\]*(basic|token))\s+[\"']?$"
#: Tokens that their issuers give a form of their own.
KNOWN_TOKENS = r"(?<![A-Za-z0-9])(" + "|".join((
    r"(AKIA|ASIA)[0-9A-Z]{16}(?![0-9A-Za-z])", r"gh[pousr]_[A-Za-z0-9]{36,}", r"github_pat_[A-Za-z0-9_]{22,}", r"glpat-[\w\-]{20,}",
    r"xox[abeoprs]-[0-9A-Za-z\-]{10,}", r"[sr]k_(live|test)_[0-9A-Za-z]{16,}", r"sk-[A-Za-z0-9_\-]{32,}", r"AIza[\w\-]{35}(?![\w\-])",
    r"npm_[A-Za-z0-9]{36}", r"hf_[A-Za-z0-9]{34}", r"SG\.[\w\-]{22}\.[\w\-]{43}", r"eyJ[\w\-]{8,}\.eyJ[\w\-]{8,}\.[\w\-]*",
)) + ")"
NEAR = 80  # characters of each neighbouring word or string that are looked at
FEATURES = [
    "length", "digits", "capitals", "symbols", "hexadecimal", "class_changes", "distinct", "word_cover",
    "credential_before", "known_token", "quoted", "address", "test_path",
]


def frequent_words(df: DataFrame, text_col: str = "text", most: int = 10_000) -> list[str]:
    """The ``most`` frequent words of four or more letters a-z, counted over all texts."""
    words = F.regexp_extract_all(F.lower(text_col), F.lit(r"(?<!\S)[a-z]{4,}(?=[.,;:!?]?(\s|$))"), F.lit(0))
    counts = df.select(F.explode(words).alias("word")).groupBy("word").count().where("count > 2")
    return [r.word for r in counts.orderBy(F.desc("count"), "word").limit(most).collect()]


def _covered(text: Column, words: list[str]) -> Column:
    """Characters of ``text`` in parts that are known words; a part ends at other characters and before a capital."""
    parts = F.regexp_extract_all(text, F.lit("[A-Z]?[a-z]{3,}|[A-Z]{4,}"), F.lit(0))
    return F.length(F.array_join(F.filter(parts, lambda part: F.lower(part).isin(words)), ""))


def find_candidates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """Every string in ``df`` that could be a secret, with the text before and after it.

    A candidate is a run of 16 or more characters of ``[A-Za-z0-9+/=_.@-]`` with
    a digit in it; a word can hold many, as in minified JSON. A name that a run
    assigns its value to, as in ``API_KEY=...``, is no part of the candidate.
    Returns doc_id, path, place (number of the word), candidate, before (what
    stands before it since the last ``,;&{}|`` in its word, or else with the
    two words before), after (the next character) and covered (characters in
    frequent words of ``df``). Null and empty texts have none. A token of known
    form needs no digit.
    """
    some = df.where(F.col(text_col).rlike(CANDIDATE)).select(
        F.col(id_col).alias("doc_id"),
        F.col(path_col).cast("string").alias("path"),
        F.explode(F.array(F.split(text_col, r"[\x20\x09-\x0D]+"))).alias("words"),
    )

    def end_of(text: Column) -> Column:
        return F.right(F.coalesce(text, F.lit("")), F.lit(NEAR))

    long = F.filter(F.transform("words", lambda w, i: F.when(F.length(w) >= SHORTEST, i)), lambda i: i.isNotNull())
    near = F.transform(long, lambda i: F.struct(
        i.alias("place"), F.get("words", i).alias("word"),
        F.concat_ws(" ", end_of(F.get("words", i - 2)), end_of(F.get("words", i - 1)), F.lit("")).alias("ahead"),
    ))
    found = some.select("doc_id", "path", F.explode(near).alias("near")).select("doc_id", "path", "near.*")
    # Runs stand at the odd places of ``parts``, what is between them at the even ones.
    marked = F.regexp_replace(F.translate("word", "\x01", " "), CANDIDATE, "\x01$0\x01")
    found = found.select("doc_id", "path", "place", "ahead", F.explode(F.array(F.split(marked, "\x01"))).alias("parts")).where(F.size("parts") > 1)
    runs = F.transform(F.sequence(F.lit(1), F.size("parts") - 2, F.lit(2)), lambda i: F.struct(
        F.get("parts", i).alias("run"),
        F.concat(F.when(i > 1, end_of(F.get("parts", i - 2))).otherwise(F.lit("")), end_of(F.get("parts", i - 1))).alias("own"),
        F.substring(F.get("parts", i + 1), 1, 1).alias("after"),
        (i == 1).alias("first"),
    ))
    found = found.select("doc_id", "path", "place", "ahead", F.explode(runs).alias("found")).select("doc_id", "path", "place", "ahead", "found.*")
    since = F.substring_index(F.translate("own", ";&{}|", ",,,,,"), ",", -1)
    before = F.when(F.col("first") & (F.length(since) == F.length("own")), F.concat("ahead", "own")).otherwise(since)
    found = found.withColumn("before", before)
    name = F.when(F.col("before").rlike(ASSIGNED), F.lit("")).otherwise(F.regexp_extract("run", "^[^=]*=+(?=[^=])", 0))
    found = found.withColumn("name", name).withColumn("candidate", F.substring("run", F.length("name") + 1, F.length("run")))
    found = found.where((F.length("candidate") >= SHORTEST) & F.col("candidate").rlike("[0-9]|" + KNOWN_TOKENS))
    covered = _covered(F.col("candidate"), frequent_words(df, text_col)).alias("covered")
    return found.select("doc_id", "path", "place", "candidate", F.concat("before", "name").alias("before"), "after", covered)


def _share(pattern: str) -> Column:
    return F.regexp_count("candidate", F.lit(pattern)) / F.length("candidate")


def with_features(candidates: DataFrame) -> DataFrame:
    """Add the numbers that the forest reads; nulls in any column count as absent."""
    text = F.coalesce("before", F.lit(""))
    kinds = F.translate(F.regexp_replace(F.regexp_replace("candidate", "[0-9]+", "0"), "[A-Za-z]+", "a"), "+/=_.@-", "")
    values = {
        "length": F.length("candidate"),
        "digits": _share("[0-9]"),
        "capitals": _share("[A-Z]"),
        "symbols": _share("[^A-Za-z0-9]"),
        "hexadecimal": F.col("candidate").rlike("^[0-9A-Fa-f]+$"),
        "class_changes": F.length(kinds) / F.length("candidate"),
        "distinct": F.size(F.array_distinct(F.split("candidate", ""))) / F.length("candidate"),
        "word_cover": F.col("covered") / F.length("candidate"),
        "credential_before": text.rlike(CREDENTIAL_NAMES),
        "known_token": F.col("candidate").rlike(KNOWN_TOKENS),
        "quoted": text.rlike(r"[\"']$") & F.coalesce("after", F.lit("")).isin('"', "'"),
        "address": F.col("candidate").contains("@") | text.rlike("(?i)(https?:|www)$"),
        "test_path": F.coalesce("path", F.lit("")).rlike("(?i)(test|example|sample|fixture|mock)"),
    }
    return candidates.withColumns({name: F.coalesce(values[name].cast("double"), F.lit(0.0)) for name in FEATURES})


def label_findings(candidates: DataFrame) -> DataFrame:
    """Findings labelled by form, with null for those whose form doesn't tell.

    1: tokens of known form, and values of letters and digits that are assigned
    to a credential name or follow ``Bearer``. 0: addresses, numbers and dates,
    and strings that frequent words cover by half, elsewhere.
    """
    text, candidate = F.coalesce("before", F.lit("")), F.col("candidate")
    address = candidate.contains("@") | text.rlike("(?i)(https?:|www)$")
    wordy = F.col("covered") * 2 >= F.length("candidate")
    given = (text.rlike(ASSIGNED) | text.rlike(BEARER)) & candidate.rlike("[A-Za-z]") & ~address & ~wordy
    label = F.when(candidate.rlike(KNOWN_TOKENS) | given, 1.0).when(address | wordy | ~candidate.rlike("[A-Za-z]"), 0.0)
    return candidates.withColumn("label", label)


def train_filter(labelled: DataFrame, trees: int = 20, depth: int = 6) -> RandomForestClassificationModel | None:
    """Fit the forest on all labelled findings; both labels weigh alike, however many more one has.

    Returns None when the findings don't have both labels.
    """
    counts = {r.label: r["count"] for r in labelled.where("label in (0, 1)").groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    fewest = min(counts.values())
    weight = F.when(F.col("label") == 1, fewest / counts[1.0]).otherwise(fewest / counts[0.0]).alias("weight")
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(labelled.where("label in (0, 1)")))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=5, weightCol="weight").fit(rows.select("features", "label", weight))
    return forest.copy()  # without the training summary, whose session can't go to tasks once it has observed metrics


def scan_secrets(candidates: DataFrame, model: RandomForestClassificationModel | None, least: float = 0.5) -> DataFrame:
    """Candidates that the forest takes for secrets, with their probability; without a forest, all with null.

    Tokens of known form stay whatever the forest says: a corpus may hold too few to learn from.
    """
    columns = [c for c in candidates.columns if c != "covered"]
    if model is None:
        return candidates.select(*columns, F.lit(None).cast("double").alias("probability"))
    rated = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(candidates)))
    rated = rated.withColumn("chance", vector_to_array("probability")[1])
    return rated.where((F.col("chance") >= least) | (F.col("known_token") == 1)).select(*columns, F.col("chance").alias("probability"))
