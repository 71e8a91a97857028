"""International football results and goals: typed loading, goal-to-match linking and leaderboards.

Goals link to matches on the date and the *unordered* pair of teams, because the goal feed
sometimes lists home and away the other way round. The pair is normalised into equi-join
keys ``(date, least(team), greatest(team))`` so the join hashes on all three instead of
testing a disjunction per candidate pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomframe.functions import decade_label, strict_iso_date
from loomframe.operators.relational import first_by, top_k
from loomframe.sources import read_table, run_sql, save_table

DATABASE = "football"

MATCH_SCHEMA = ("match_date DATE, home_team STRING, away_team STRING, home_score INT, away_score INT, "
                "tournament STRING, city STRING, country STRING, neutral BOOLEAN")
GOAL_SCHEMA = ("goal_date STRING, home_team STRING, away_team STRING, team STRING, scorer STRING, "
               "minute INT, own_goal BOOLEAN, penalty BOOLEAN")


def read_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_results", MATCH_SCHEMA)


def read_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "goal_events", GOAL_SCHEMA)


def with_pair_key(df: DataFrame, date_col, home: str = "home_team", away: str = "away_team") -> DataFrame:
    """Adds the normalised link key ``_d, _t1, _t2`` (date, smaller team, larger team)."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return df.select("*", d.alias("_d"), F.least(home, away).alias("_t1"), F.greatest(home, away).alias("_t2"))


PAIR_KEY = ["_d", "_t1", "_t2"]


def match_keys(matches: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Distinct link keys of the match table (plus optional columns), so duplicates never multiply goals."""
    cols = PAIR_KEY + (extra or [])
    return with_pair_key(matches, "match_date").select(*cols).distinct()


def goals_keyed(goals: DataFrame) -> DataFrame:
    return with_pair_key(goals.withColumn("_gdate", strict_iso_date("goal_date")), "_gdate")


def football_load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw results and goals into managed tables of database ``football`` (replacing earlier
    loads; goal_date typed as DATE, invalid text kept as NULL) and report what was stored."""
    matches = read_matches(spark, data_dir)
    goals = read_goals(spark, data_dir).withColumn("goal_date", strict_iso_date("goal_date"))
    stored_m = save_table(matches, DATABASE, "match_results")
    stored_g = save_table(goals, DATABASE, "goal_events")
    report_m = stored_m.agg(F.lit("match_results").alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                            F.count_if(F.col("match_date").isNull()).alias("null_dates"))
    report_g = stored_g.agg(F.lit("goal_events").alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                            F.count_if(F.col("goal_date").isNull()).alias("null_dates"))
    return report_m.unionByName(report_g)


def world_cup_top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best World Cup scorers (own goals and unknown scorers excluded), saved as a table."""
    wc = match_keys(read_matches(spark, data_dir).where(F.col("tournament") == "World Cup"))
    goals = (goals_keyed(read_goals(spark, data_dir))
             .where(~F.col("own_goal") & F.col("scorer").isNotNull())
             .join(wc, PAIR_KEY, "left_semi"))
    per_scorer = goals.groupBy("scorer").agg(F.count(F.lit(1)).alias("goals"))
    best = top_k(per_scorer, [F.col("goals").desc(), F.col("scorer").asc()], 10)
    return save_table(best.select("rank", "scorer", "goals"), DATABASE, "world_cup_top_scorers")


def _scored_sides(matches: DataFrame) -> DataFrame:
    """One row per (match, side): team, goals for and goals against, for matches with both scores."""
    scored = matches.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    sides = F.array(
        F.struct(F.col("home_team").alias("team"), F.col("home_score").alias("gf"), F.col("away_score").alias("ga")),
        F.struct(F.col("away_team").alias("team"), F.col("away_score").alias("gf"), F.col("home_score").alias("ga")))
    return scored.select(F.inline(sides))


def team_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played, won, drawn, lost, goals for and against per team, from whichever side it played."""
    sides = _scored_sides(read_matches(spark, data_dir))
    return (sides.groupBy("team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("gf") > F.col("ga")).alias("won"),
        F.count_if(F.col("gf") == F.col("ga")).alias("drawn"),
        F.count_if(F.col("gf") < F.col("ga")).alias("lost"),
        F.sum("gf").cast("bigint").alias("goals_for"),
        F.sum("ga").cast("bigint").alias("goals_against"))
        .withColumn("win_share", F.col("won") / F.col("played")))


def team_mean_goal_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean goals per appearance for each team, then the lowest and highest of those means."""
    means = _scored_sides(read_matches(spark, data_dir)).groupBy("team").agg(F.avg("gf").alias("m"))
    return means.agg(
        F.count(F.lit(1)).alias("teams"),
        F.min("m").alias("min_mean"), first_by("team", F.col("m"), F.col("team")).alias("min_team"),
        F.max("m").alias("max_mean"), first_by("team", -F.col("m"), F.col("team")).alias("max_team"))


def top_host_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten countries hosting most matches, with the neutral-ground count."""
    per_country = read_matches(spark, data_dir).groupBy("country").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(F.col("neutral")).alias("neutral_matches"))
    best = top_k(per_country, [F.col("matches").desc(), F.col("country").asc()], 10)
    return best.select("rank", "country", "matches", "neutral_matches")


def goals_with_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (goal, match) pair agreeing on date and unordered teams, with match facts."""
    matches = with_pair_key(read_matches(spark, data_dir), "match_date").select(
        *PAIR_KEY, F.col("home_team").alias("m_home"), F.col("away_team").alias("m_away"),
        "tournament", "city", "country")
    goals = goals_keyed(read_goals(spark, data_dir)).where(F.col("_d").isNotNull())
    joined = goals.join(matches, PAIR_KEY)
    return joined.select(
        F.col("_d").alias("goal_date"), F.col("m_home").alias("home_team"), F.col("m_away").alias("away_team"),
        "team", "scorer", "minute", "own_goal", "penalty", "tournament", "city", "country")


def tournament_goal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals, penalties, own goals and mean minute per tournament, over goals linked to a match."""
    tours = match_keys(read_matches(spark, data_dir), ["tournament"])
    goals = goals_keyed(read_goals(spark, data_dir)).join(tours, PAIR_KEY)
    return (goals.groupBy("tournament").agg(
        F.count(F.lit(1)).alias("goals"),
        F.count_if(F.col("penalty")).alias("penalties"),
        F.count_if(F.col("own_goal")).alias("own_goals"),
        F.avg("minute").alias("mean_minute"))
        .withColumn("penalty_share", F.col("penalties") / F.col("goals"))
        .select("tournament", "goals", "penalties", "own_goals", "penalty_share", "mean_minute"))


def unmatched_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goal rows that link to no match, with the reason (bad_date or no_match)."""
    keys = match_keys(read_matches(spark, data_dir))
    goals = goals_keyed(read_goals(spark, data_dir))
    orphans = goals.join(keys, PAIR_KEY, "left_anti")
    reason = F.when(F.col("_d").isNull(), F.lit("bad_date")).otherwise(F.lit("no_match"))
    return orphans.select("goal_date", "home_team", "away_team", "team", "scorer", "minute", "own_goal",
                          "penalty", reason.alias("reason"))


def scorer_goals_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals per decade with the decade's top scorer (ties to the smaller name)."""
    goals = (read_goals(spark, data_dir)
             .withColumn("_d", strict_iso_date("goal_date"))
             .where(F.col("_d").isNotNull() & ~F.col("own_goal") & F.col("scorer").isNotNull())
             .withColumn("decade", decade_label(F.year("_d"))))
    per_scorer = goals.groupBy("decade", "scorer").agg(F.count(F.lit(1)).alias("n"))
    return per_scorer.groupBy("decade").agg(
        F.sum("n").cast("bigint").alias("goals"),
        F.count(F.lit(1)).alias("scorers"),
        first_by("scorer", -F.col("n"), F.col("scorer")).alias("top_scorer"),
        F.max("n").alias("top_goals"))


# DuckDB statements over the raw tables, stating what the jobs above return.
_GOAL_DATE_SQL = ("CASE WHEN regexp_full_match(goal_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                  "THEN CAST(try_strptime(goal_date, '%Y-%m-%d') AS DATE) END")

WORLD_CUP_TOP_SCORERS_SQL = f"""
WITH g AS (SELECT *, {_GOAL_DATE_SQL} AS d FROM goal_events),
wc AS (SELECT * FROM g WHERE NOT own_goal AND scorer IS NOT NULL AND EXISTS (
  SELECT 1 FROM match_results m WHERE m.tournament = 'World Cup' AND m.match_date = g.d
  AND least(m.home_team, m.away_team) = least(g.home_team, g.away_team)
  AND greatest(m.home_team, m.away_team) = greatest(g.home_team, g.away_team)))
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, scorer) AS INT) AS rank, scorer, count(*) AS goals
FROM wc GROUP BY scorer ORDER BY goals DESC, scorer LIMIT 10
"""

TEAM_RECORDS_SQL = """
WITH s AS (
  SELECT home_team AS team, home_score AS gf, away_score AS ga FROM match_results
  WHERE home_score IS NOT NULL AND away_score IS NOT NULL
  UNION ALL
  SELECT away_team, away_score, home_score FROM match_results
  WHERE home_score IS NOT NULL AND away_score IS NOT NULL)
SELECT team, count(*) AS played, count(*) FILTER (WHERE gf > ga) AS won,
  count(*) FILTER (WHERE gf = ga) AS drawn, count(*) FILTER (WHERE gf < ga) AS lost,
  CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against,
  count(*) FILTER (WHERE gf > ga) / count(*) AS win_share
FROM s GROUP BY team
"""

TEAM_MEAN_GOAL_RANGE_SQL = """
WITH s AS (
  SELECT home_team AS team, home_score AS gf FROM match_results WHERE home_score IS NOT NULL AND away_score IS NOT NULL
  UNION ALL
  SELECT away_team, away_score FROM match_results WHERE home_score IS NOT NULL AND away_score IS NOT NULL),
m AS (SELECT team, avg(gf) AS m FROM s GROUP BY team)
SELECT count(*) AS teams, min(m) AS min_mean, arg_min(team, (m, team)) AS min_team,
  max(m) AS max_mean, arg_min(team, (-m, team)) AS max_team FROM m
"""

TOP_HOST_COUNTRIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, country) AS INT) AS rank, country,
  count(*) AS matches, count(*) FILTER (WHERE neutral) AS neutral_matches
FROM match_results GROUP BY country ORDER BY matches DESC, country LIMIT 10
"""

GOALS_WITH_MATCHES_SQL = f"""
WITH g AS (SELECT *, {_GOAL_DATE_SQL} AS d FROM goal_events)
SELECT g.d AS goal_date, m.home_team, m.away_team, g.team, g.scorer, g.minute, g.own_goal, g.penalty,
  m.tournament, m.city, m.country
FROM g JOIN match_results m ON m.match_date = g.d
  AND least(m.home_team, m.away_team) = least(g.home_team, g.away_team)
  AND greatest(m.home_team, m.away_team) = greatest(g.home_team, g.away_team)
"""

TOURNAMENT_GOAL_PROFILE_SQL = f"""
WITH g AS (SELECT *, {_GOAL_DATE_SQL} AS d FROM goal_events),
t AS (SELECT DISTINCT match_date, least(home_team, away_team) AS t1, greatest(home_team, away_team) AS t2, tournament
      FROM match_results),
j AS (SELECT g.*, t.tournament FROM g JOIN t ON t.match_date = g.d
      AND t.t1 = least(g.home_team, g.away_team) AND t.t2 = greatest(g.home_team, g.away_team))
SELECT tournament, count(*) AS goals, count(*) FILTER (WHERE penalty) AS penalties,
  count(*) FILTER (WHERE own_goal) AS own_goals,
  count(*) FILTER (WHERE penalty) / count(*) AS penalty_share, avg(minute) AS mean_minute
FROM j GROUP BY tournament
"""

UNMATCHED_GOALS_SQL = f"""
WITH g AS (SELECT *, {_GOAL_DATE_SQL} AS d FROM goal_events)
SELECT goal_date, home_team, away_team, team, scorer, minute, own_goal, penalty,
  CASE WHEN d IS NULL THEN 'bad_date' ELSE 'no_match' END AS reason
FROM g WHERE d IS NULL OR NOT EXISTS (
  SELECT 1 FROM match_results m WHERE m.match_date = g.d
  AND least(m.home_team, m.away_team) = least(g.home_team, g.away_team)
  AND greatest(m.home_team, m.away_team) = greatest(g.home_team, g.away_team))
"""

SCORER_GOALS_BY_DECADE_SQL = f"""
WITH g AS (SELECT *, {_GOAL_DATE_SQL} AS d FROM goal_events),
f AS (SELECT CAST(floor(year(d) / 10) * 10 AS BIGINT) || 's' AS decade, scorer FROM g
      WHERE d IS NOT NULL AND NOT own_goal AND scorer IS NOT NULL),
s AS (SELECT decade, scorer, count(*) AS n FROM f GROUP BY ALL)
SELECT decade, CAST(sum(n) AS BIGINT) AS goals, count(*) AS scorers, arg_min(scorer, (-n, scorer)) AS top_scorer,
  max(n) AS top_goals FROM s GROUP BY decade
"""

FOOTBALL_LOAD_TABLES_SQL = f"""
SELECT 'match_results' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE match_date IS NULL) AS null_dates
FROM match_results
UNION ALL
SELECT 'goal_events', count(*), count(*) FILTER (WHERE ({_GOAL_DATE_SQL}) IS NULL) FROM goal_events
"""


WORLD_CUP_SCORERS_SPARK_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, scorer) AS INT) AS rank, scorer, count(*) AS goals
FROM goals g
WHERE NOT g.own_goal AND g.scorer IS NOT NULL AND EXISTS (
  SELECT 1 FROM matches m WHERE m.tournament = 'World Cup' AND m.match_date = g.goal_day
    AND least(m.home_team, m.away_team) = least(g.home_team, g.away_team)
    AND greatest(m.home_team, m.away_team) = greatest(g.home_team, g.away_team))
GROUP BY scorer ORDER BY goals DESC, scorer LIMIT 10
"""


def world_cup_top_scorers_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The World Cup leaderboard stated in Spark SQL over views bound for this call."""
    goals = read_goals(spark, data_dir).withColumn("goal_day", strict_iso_date("goal_date"))
    return run_sql(spark, WORLD_CUP_SCORERS_SPARK_SQL, goals=goals, matches=read_matches(spark, data_dir))


WORLD_CUP_TOP_SCORERS_SQL_SQL = WORLD_CUP_TOP_SCORERS_SQL
