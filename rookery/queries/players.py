"""Queries on player statistics, head-to-head records and time series in the games table."""

from pyspark.sql import DataFrame, SparkSession

from rookery.plans import players, significance, timelines
from rookery.queries import sql_parts as sql
from rookery.sources.tables import read_table


def player_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Unpivot each game into one row per player, as a base table for per-player statistics.

    Each row includes the player's game count for that colour, the denominator for their rates.
    """
    return players.outcomes_with_totals(read_table(spark, tables, "games"))


PLAYER_OUTCOMES_SQL = f"""
SELECT game_no, player, color,
    if(score = 1, 1, 0) AS win, if(score = 0, 1, 0) AS loss, if(score = 0.5, 1, 0) AS draw, score,
    count(*) OVER (PARTITION BY player, color) AS games_played
FROM {sql.explode_sides("games")} WHERE player IS NOT NULL AND {sql.COUNTABLE}"""


def player_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize each player's record, score by colour, opponent count, peak rating and active date range."""
    return players.player_profiles(read_table(spark, tables, "games"))


PLAYER_PROFILES_SQL = f"""
SELECT player, {sql.SCORE_COUNTS},
    avg(score) FILTER (color = 'white') AS white_score,
    avg(score) FILTER (color = 'black') AS black_score,
    count(DISTINCT opponent) FILTER (opponent NOT IN ('', '?', player)) AS opponents,
    max(elo) FILTER (elo > 0) AS peak_elo, min(game_date) AS first_date, max(game_date) AS last_date
FROM {sql.PLAYER_SIDES} GROUP BY 1"""


def monthly_leaderboard(spark: SparkSession, tables: str) -> DataFrame:
    """Return each month's top ten players by mean score, among those with at least five finished games."""
    return players.monthly_leaderboard(read_table(spark, tables, "games"))


MONTHLY_LEADERBOARD_SQL = f"""
SELECT month,
    (row_number() OVER (PARTITION BY month ORDER BY score DESC, n_games DESC, player))::INT AS position,
    player, n_games, score
FROM (
    SELECT date_trunc('month', game_date)::DATE AS month, player, count(*) AS n_games,
        sum(score) / count(*) AS score
    FROM {sql.PLAYER_SIDES} WHERE {sql.FINISHED} AND game_date IS NOT NULL GROUP BY 1, 2)
WHERE n_games >= 5 QUALIFY position <= 10"""


def head_to_head(spark: SparkSession, tables: str) -> DataFrame:
    """Return wins, draws and the latest game date for each pair of opponents."""
    return players.head_to_head(read_table(spark, tables, "games"))


HEAD_TO_HEAD_SQL = f"""
SELECT player AS player_a, opponent AS player_b, count(*) AS n_games,
    count(*) FILTER (score = 1) AS a_wins, count(*) FILTER (score = 0) AS b_wins,
    count(*) FILTER (score = 0.5) AS draws, count(*) FILTER (score IS NULL) AS unfinished,
    max(game_date) AS last_date
FROM {sql.PLAYER_SIDES} WHERE player < opponent AND opponent <> '?' GROUP BY 1, 2"""


def player_repertoire(spark: SparkSession, tables: str) -> DataFrame:
    """Return each player's three most played openings as White and as Black."""
    return players.player_repertoire(read_table(spark, tables, "games"))


PLAYER_REPERTOIRE_SQL = f"""
SELECT player, color,
    (row_number() OVER (PARTITION BY player, color ORDER BY count(*) DESC, eco))::INT AS position,
    eco, count(*) AS n_games, count(*) / sum(count(*)) OVER (PARTITION BY player, color) AS share,
    avg(score) AS score
FROM {sql.PLAYER_SIDES} WHERE {sql.FINISHED} AND {sql.VALID_ECO}
GROUP BY player, color, eco QUALIFY position <= 3"""


def player_streaks(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each player's longest winning, losing and unbeaten streaks."""
    return timelines.player_streaks(read_table(spark, tables, "games"))


PLAYER_STREAKS_SQL = f"""
SELECT player, length(form) AS n_games,
    list_max([length(run) FOR run IN regexp_extract_all(form, 'W*')]) AS win_streak,
    list_max([length(run) FOR run IN regexp_extract_all(form, 'L*')]) AS loss_streak,
    list_max([length(run) FOR run IN regexp_extract_all(form, '[WD]*')]) AS unbeaten_streak
FROM (
    SELECT player, string_agg(CASE score WHEN 1 THEN 'W' WHEN 0 THEN 'L' ELSE 'D' END, ''
        ORDER BY game_date, game_time, game_no NULLS LAST, score) AS form
    FROM {sql.PLAYER_SIDES}
    WHERE {sql.FINISHED} AND game_date IS NOT NULL AND {sql.VALID_TIME} GROUP BY 1)"""


def rolling_player_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each player's win, loss and draw rates over a rolling 30-day window."""
    return timelines.rolling_player_rates(read_table(spark, tables, "games"))


ROLLING_PLAYER_RATES_SQL = f"""
SELECT DISTINCT player, game_date, count(*) OVER (PARTITION BY player, game_date) AS day_games,
    count(*) OVER recent AS window_games,
    avg(if(score = 1, 1, 0)) OVER recent AS win_rate,
    avg(if(score = 0, 1, 0)) OVER recent AS loss_rate,
    avg(if(score = 0.5, 1, 0)) OVER recent AS draw_rate
FROM {sql.PLAYER_SIDES} WHERE {sql.FINISHED} AND game_date IS NOT NULL
WINDOW recent AS (PARTITION BY player ORDER BY game_date RANGE INTERVAL 29 DAY PRECEDING)"""


def month_end_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Return month-end ratings per player, forward-filling inactive months for charts and monthly joins."""
    return timelines.month_end_ratings(read_table(spark, tables, "games"))


MONTH_END_RATINGS_SQL = f"""
WITH active AS (
    SELECT player, date_trunc('month', game_date)::DATE AS month, count(*) AS n_games,
        last(elo ORDER BY game_date, game_time, elo) AS elo
    FROM {sql.PLAYER_SIDES} WHERE elo > 0 AND game_date IS NOT NULL AND {sql.VALID_TIME} GROUP BY 1, 2
), calendar AS (
    SELECT player, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM active GROUP BY 1
)
SELECT *, elo - lag(elo) OVER (PARTITION BY player ORDER BY month) AS elo_change
FROM (
    SELECT player, month, coalesce(n_games, 0) AS n_games,
        last_value(elo IGNORE NULLS) OVER (PARTITION BY player ORDER BY month) AS elo
    FROM calendar LEFT JOIN active USING (player, month))"""


def cohort_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the share of each monthly cohort of new players that is active in later months."""
    return timelines.cohort_retention(read_table(spark, tables, "games"))


COHORT_RETENTION_SQL = f"""
SELECT *, n_players / first(n_players) OVER (PARTITION BY cohort ORDER BY months_since) AS retention
FROM (
    SELECT cohort, date_diff('month', cohort, game_date)::INT AS months_since,
        count(DISTINCT player) AS n_players
    FROM (
        SELECT *, date_trunc('month', min(game_date) OVER (PARTITION BY player))::DATE AS cohort
        FROM {sql.PLAYER_SIDES} WHERE game_date IS NOT NULL)
    GROUP BY 1, 2)"""


def color_advantage_tests(spark: SparkSession, tables: str) -> DataFrame:
    """Test whether each player's results differ significantly by colour, correcting for multiple testing."""
    return significance.color_advantage_tests(read_table(spark, tables, "games"))
