"""Jobs that bring together what several datasets know about a film."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.operators.projection import clean_projection, typed_columns
from rowgate.operators.validation import annotate
from rowgate.plans.feeds import RECORDS_SCHEMA, load_feeds
from rowgate.plans.validation import movie_rule_sets
from rowgate.rules import KIND_MISSING, RuleSet, compile_checks, cell_resolver
from rowgate.session import new_work_dir
from rowgate.sinks.publish import publish_run, read_published
from rowgate.sources.tables import STAGING_COLUMNS, STAGING_SCHEMA, read_movie_records, read_table

FILM = ("title", "year")
REPAIRABLE = ("Runtime (Minutes)", "Rating", "Votes", "Revenue (Millions)", "Metascore")
REPAIRED_SCHEMA = f"row_id BIGINT, filled ARRAY<STRING>, {STAGING_SCHEMA}"


def scorecard(staged: DataFrame, records: DataFrame) -> DataFrame:
    """Films, screenings and reviews of each staged title, with their mean rating, price and score.

    ``records`` are judged feed records.  Each side is summed up by title before the join, so nothing is
    counted twice and a title with very many screenings is combined inside each task.
    """
    films = staged.distinct().groupBy("title").agg(F.count(F.lit(1)).alias("n_films"), F.avg("rating").alias("avg_rating"))

    def by_title(dataset: str, number: str, count: str, mean: str) -> DataFrame:
        return (records.filter((F.col("dataset") == dataset) & F.col("is_valid"))
                .groupBy(F.col("texts")["film_title"].alias("title"))
                .agg(F.count(F.lit(1)).alias(count), F.avg(F.col("numbers")[number]).alias(mean)))

    joined = (films.join(by_title("screenings", "price", "n_screenings", "avg_price"), "title", "left")
              .join(by_title("critic_reviews", "score", "n_reviews", "avg_score"), "title", "left"))
    return joined.select("title", "n_films", "avg_rating", F.coalesce("n_screenings", F.lit(0)).alias("n_screenings"), "avg_price",
                         F.coalesce("n_reviews", F.lit(0)).alias("n_reviews"), "avg_score")


def film_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed feeds, then compare user ratings, critic scores and ticket prices of each staged title."""
    root = new_work_dir(spark, "feeds")
    load_feeds(spark, read_table(spark, folder, "landed_files"), read_table(spark, folder, "feed_rules"), root)
    return scorecard(read_table(spark, folder, "staged_movies"), read_published(spark, root, "records", RECORDS_SCHEMA))


def repaired_records(records: DataFrame, staged: DataFrame, rule_set: RuleSet) -> DataFrame:
    """Rejected movie records whose only faults are missing numbers that clean records of the same film agree on.

    Films are the same when title and year are equal.  A number is filled in when the film's clean records,
    staged or in ``records``, hold exactly one distinct value of it; a record with any other fault is left out.
    """
    checks = compile_checks(rule_set, cell_resolver(records))
    target = {h: rule_set.field(h).target_column for h in REPAIRABLE}
    clean = staged.select(*STAGING_COLUMNS).unionByName(
        clean_projection(records, rule_set, STAGING_SCHEMA).select(*STAGING_COLUMNS))
    # The smallest and the largest value tell whether there is one: no list of a film's values is gathered.
    known = clean.groupBy(*FILM).agg(*[F.when(F.min(c) == F.max(c), F.min(c)).alias(f"known_{c}") for c in target.values()])

    kinds = {c.rule.source_column: c.kind for c in checks}
    missing = {h: F.coalesce(kinds[h] == KIND_MISSING, F.lit(False)) for h in REPAIRABLE}
    other_faults = reduce(lambda a, b: a | b, [kinds[h].isNotNull() & ~missing.get(h, F.lit(False)) for h in kinds])
    broken = (annotate(records, rule_set, keep_parsed=True).filter(~F.col("is_valid") & ~other_faults)
              .select("row_id", *typed_columns(records, rule_set, STAGING_SCHEMA),
                      *[missing[h].alias(f"missing_{c}") for h, c in target.items()]))
    in_order = [c.rule.source_column for c in checks if c.rule.source_column in target]
    filled = F.array_compact(F.array(*[F.when(F.col(f"missing_{target[h]}"), F.lit(h)) for h in in_order]))
    complete = reduce(lambda a, b: a & b, [~F.col(f"missing_{c}") | F.col(f"known_{c}").isNotNull() for c in target.values()])
    value = {c: F.when(F.col(f"missing_{c}"), F.col(f"known_{c}")).otherwise(F.col(c)).alias(c) for c in target.values()}
    return (broken.join(known, list(FILM)).filter(complete)
            .select("row_id", filled.alias("filled"), *[value.get(c, F.col(c)) for c in STAGING_COLUMNS]))


def repair_incomplete_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Fill in rejected records from clean ones of the same film, append them to the clean table in one commit and return them."""
    root = new_work_dir(spark, "repairs")
    repaired = repaired_records(read_movie_records(spark, folder), read_table(spark, folder, "staged_movies"),
                                movie_rule_sets(spark, folder)["strict"])
    publish_run(spark, root, {"clean": repaired})
    return read_published(spark, root, "clean", REPAIRED_SCHEMA)
