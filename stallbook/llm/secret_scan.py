"""Secret scanning that classifies each candidate by how widely it is shared across the corpus.

A key that appears under many unrelated owners was copied from documentation. A key that looks randomly generated and
appears under a single owner, in any number of their repositories, may still be valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.llm.corpus import apply_text_udf, materialize
from stallbook.llm.secret_patterns import (
    BASE_PATTERNS,
    CANDIDATES_SCHEMA,
    OPAQUE_KIND,
    find_candidates,
)
from stallbook.operators.joins import lookup_join

SECRET_KINDS = (*BASE_PATTERNS, OPAQUE_KIND)


def scan_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    min_example_owners: int = 3,
    min_example_repositories: int = 5,
) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` for every row, including duplicate rows and rows with a null id.

    Each entry in ``secrets`` has ``start`` and ``end`` (code point offsets, end exclusive), ``kind``, the number of
    distinct ``owners`` and ``repositories`` containing the same string across the corpus, and a ``verdict``:

    - ``example``: found under at least ``min_example_owners`` owners and ``min_example_repositories`` repositories;
    - ``placeholder``: not an example, but repetitive or marked as a placeholder by its wording;
    - ``live``: everything else.

    A span covers the full match, so for an assignment it starts at the keyword. Only the secret value, from
    ``value_start`` to ``end``, is counted and classified.

    Base pattern matches are always reported; opaque tokens are reported only when live. Entries are sorted by start,
    then by ``SECRET_KINDS`` order. Null or empty text yields an empty list. ``owner`` and ``repository`` are column
    names. Repository names only need to be unique per owner, and nulls are treated as a single value.
    """
    candidates = apply_text_udf(docs, find_candidates, CANDIDATES_SCHEMA).alias(
        "candidates"
    )
    rows = docs.select(
        "doc_id",
        F.col(owner).alias("owner"),
        F.col(repository).alias("repository"),
        candidates,
    )
    rows = materialize(rows.withColumn("row_no", F.monotonically_increasing_id()))
    matches = rows.select("row_no", "owner", "repository", F.inline("candidates"))

    is_example = (F.col("owners") >= min_example_owners) & (
        F.col("repositories") >= min_example_repositories
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("looks_live"), "live")
        .otherwise("placeholder")
    )
    classified = lookup_join(
        matches, _count_owners_and_repositories(matches), "digest"
    ).withColumn("verdict", verdict)
    findings = classified.filter(
        (F.col("kind") != OPAQUE_KIND) | (F.col("verdict") == "live")
    )
    kind_rank = F.array_position(F.lit(list(SECRET_KINDS)), F.col("kind"))
    secret = F.struct(
        "start", "end", "kind", "owners", "repositories", "verdict", "value_start"
    ).alias("secret")
    sorted_secrets = F.sort_array(F.collect_list(F.struct("start", kind_rank, secret)))[
        "secret"
    ]
    per_row = findings.groupBy("row_no").agg(sorted_secrets.alias("secrets"))
    return rows.join(per_row, "row_no", "left").select(
        "doc_id", F.coalesce("secrets", F.array()).alias("secrets")
    )


def _count_owners_and_repositories(matches: DataFrame) -> DataFrame:
    """Compute exact distinct counts per digest, aggregating in stages so a hot key's rows never all go to one task."""
    repositories = matches.select("digest", "owner", "repository").distinct()
    owners = repositories.groupBy("digest", "owner").count()
    return owners.groupBy("digest").agg(
        F.count("*").alias("owners"), F.sum("count").alias("repositories")
    )
