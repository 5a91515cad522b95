"""Jobs over citations and the publication years of papers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import clusters
from tessera.operators import history as ops
from tessera.plans.graph import edges
from tessera.sources.tables import load


def citation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citations received per paper and year, and in total up to that year."""
    return ops.citation_history(edges(spark, data_dir), load(spark, data_dir, "papers"))


CITATION_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM citations WHERE dst IS NOT NULL AND src <> dst),
y AS (SELECT dst AS vertex, pub_year AS year, count(*) AS n FROM e JOIN papers ON paper_id = src WHERE pub_year IS NOT NULL GROUP BY ALL)
SELECT vertex, year, n, (sum(n) OVER (PARTITION BY vertex ORDER BY year))::BIGINT AS n_total FROM y
"""


def citation_age_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of the cited literature per year, and citations that point to later years."""
    return ops.citation_ages(edges(spark, data_dir), load(spark, data_dir, "papers"))


CITATION_AGE_REPORT_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM citations WHERE dst IS NOT NULL AND src <> dst),
a AS (SELECT s.pub_year AS year, s.pub_year - d.pub_year AS age FROM e JOIN papers s ON s.paper_id = src JOIN papers d ON d.paper_id = dst
      WHERE s.pub_year IS NOT NULL AND d.pub_year IS NOT NULL)
SELECT year, count(*) AS n_citations, count(*) FILTER (age < 0) AS n_reversed, median(age) FILTER (age >= 0) AS median_age FROM a GROUP BY year
"""


def related_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every paper, the ten papers most often cited together with it."""
    return ops.related_papers(edges(spark, data_dir))


RELATED_PAPERS_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM citations WHERE dst IS NOT NULL AND src <> dst),
p AS (SELECT a.dst AS vertex, b.dst AS related, count(*) AS n_citers FROM e a JOIN e b ON a.src = b.src AND a.dst <> b.dst GROUP BY ALL)
SELECT vertex, (row_number() OVER w)::INTEGER AS pos, related, n_citers FROM p
WINDOW w AS (PARTITION BY vertex ORDER BY n_citers DESC, related) QUALIFY pos <= 10
"""


def co_cited_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading lists per topic: papers that were cited together three times or more."""
    return clusters.co_cited_clusters(edges(spark, data_dir))
