"""SQL expressions for document text, and helpers for joining annotations and labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from dockside.functions.expressions import quoted
from dockside.sources.scratch import stage

WHITE_SPACE = " \t\n\x0b\f\r"

# The text hash distinguishes rows that have the same id but different text.
ROW_KEY = ("doc_id", "version")
AS_ROW_KEY = ("doc_id", "xxhash64(text) AS version")

MAX_LABELLED_ROWS = 250_000

_LETTERS = "abcdefghijklmnopqrstuvwxyz"


def lowercase_ascii(text: str) -> str:
    """Return a SQL expression that lowercases A-Z and leaves other characters unchanged."""
    translated = f"translate({text}, '{_LETTERS.upper()}', '{_LETTERS}')"
    # `lower` is much faster and gives the same result for ASCII-only text.
    return f"if(length({text}) = octet_length({text}), lower({text}), {translated})"


def word_count(text: str) -> str:
    """Return a SQL expression that counts words delimited by ASCII whitespace (0 for null)."""
    return f"bigint(coalesce(regexp_count({text}, {quoted(f'[^{WHITE_SPACE}]+')}), 0))"


def join_annotations(
    docs: DataFrame, annotations: DataFrame, /, **columns: str
) -> DataFrame:
    """Add or replace columns of `docs` by left-joining `annotations`, unique on `ROW_KEY`.

    Column expressions refer to the two sides as `doc` and `found`; `found` is null if unmatched.
    """
    # Compute the hash before the join so the text is only shuffled if it is selected.
    version_col = "_" * max(map(len, docs.columns)) + "version"
    keyed = docs.withColumn(version_col, xxhash64("text")).alias("doc")
    join_condition = F.expr(
        f"doc.doc_id <=> found.doc_id AND {version_col} = found.version"
    )
    joined = keyed.join(annotations.alias("found"), join_condition, "left")
    select_exprs = {
        name.lower(): "doc.`{}`".format(name.replace("`", "``"))
        for name in docs.columns
    }
    select_exprs |= {name: f"{expr} AS {name}" for name, expr in columns.items()}
    return joined.selectExpr(*select_exprs.values())


def sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows of `(doc_id, label)` by id hash, with a broadcast hint.

    Labels other than 0 and 1 are dropped. Conflicting labels for an id resolve to the maximum.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    deduplicated = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    return broadcast(
        stage(deduplicated.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows))
    )
