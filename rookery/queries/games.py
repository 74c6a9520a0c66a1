"""Queries on outcomes, lengths, openings and moves in the games table."""

from pyspark.sql import DataFrame, SparkSession

from rookery.plans import lengths, moves, novelties, openings, outcomes
from rookery.queries import sql_parts as sql
from rookery.sources.tables import read_table


def outcome_share_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a cube of outcome shares by year, time control and number of computer players.

    All subtotals are included, so a dashboard can serve any filter on these dimensions from this table.
    """
    return outcomes.outcome_share_cube(read_table(spark, tables, "games"))


OUTCOME_SHARE_CUBE_SQL = f"""
WITH described AS (
    SELECT year(game_date)::INT AS game_year, time_control, {sql.OUTCOME} AS outcome,
        if(white_is_comp, 1, 0) + if(black_is_comp, 1, 0) AS computers
    FROM games WHERE {sql.COUNTABLE}
)
SELECT *, n / sum(n) OVER (PARTITION BY rolled_up, game_year, time_control, computers) AS share
FROM (
    SELECT grouping(game_year, time_control, computers)::INT AS rolled_up,
        game_year, time_control, computers, outcome, count(*) AS n
    FROM described GROUP BY outcome, CUBE (game_year, time_control, computers))"""


def rating_gap_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Build a calibration table of White's actual and Elo-expected score per 50-point rating gap bucket."""
    return outcomes.rating_gap_outcomes(read_table(spark, tables, "games"))


RATING_GAP_OUTCOMES_SQL = f"""
SELECT floor((white_elo - black_elo) / 50)::BIGINT * 50 AS gap_from, count(*) AS n_games,
    avg({sql.WHITE_SCORE}) AS white_score, avg(if(result = '1/2-1/2', 1, 0)) AS draw_rate,
    avg(1 / (1 + pow(10, least(300, (black_elo - white_elo) / 400)))) AS expected_score
FROM games WHERE {sql.FINISHED} AND white_elo > 0 AND black_elo > 0 GROUP BY 1"""


def ending_reasons(spark: SparkSession, tables: str) -> DataFrame:
    """Break down each result by termination reason, such as resignation, checkmate or time forfeit.

    The tags do not record the reason, so it is parsed from the server's last comment.
    """
    return outcomes.ending_reasons(read_table(spark, tables, "games"))


ENDING_REASONS_SQL = r"""
SELECT result, regexp_replace(closing, '^(White|Black) ', '') AS reason, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY result) AS share
FROM (
    SELECT result,
        regexp_extract_all(movetext, '\{([^{}]*)\}\s*(1-0|0-1|1/2-1/2|\*)\s*$', 1)[1] AS closing
    FROM games WHERE result IN ('1-0', '0-1', '1/2-1/2', '*'))
GROUP BY 1, 2"""


def length_by_time_control(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact game length statistics for each time control."""
    return lengths.length_by_time_control(read_table(spark, tables, "games"))


LENGTH_BY_TIME_CONTROL_SQL = """
SELECT time_control, count(*) AS n_games, avg(ply_count) AS mean_ply,
    stddev_samp(ply_count) AS stddev_ply,
    min(ply_count) FILTER (up_to * 100 >= total * 50) AS p50,
    min(ply_count) FILTER (up_to * 100 >= total * 90) AS p90,
    min(ply_count) FILTER (up_to * 100 >= total * 99) AS p99,
    max(ply_count) AS max_ply
FROM (
    SELECT *, count(*) OVER (PARTITION BY time_control ORDER BY ply_count) AS up_to,
        count(*) OVER (PARTITION BY time_control) AS total
    FROM games WHERE ply_count >= 0)
GROUP BY 1"""


def ply_survival(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a survival curve of game length for each outcome of finished games."""
    return lengths.ply_survival(read_table(spark, tables, "games"))


PLY_SURVIVAL_SQL = f"""
SELECT *, (row_number() OVER longest_first)::INT AS position,
    (sum(n) OVER longest_first)::BIGINT AS at_least,
    sum(n) OVER longest_first / sum(n) OVER (PARTITION BY outcome) AS survival
FROM (
    SELECT {sql.OUTCOME} AS outcome, ply_count, count(*) AS n
    FROM games WHERE {sql.FINISHED} AND ply_count >= 0 GROUP BY 1, 2)
WINDOW longest_first AS (PARTITION BY outcome ORDER BY ply_count DESC)"""


def opening_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate outcomes by ECO code to show which side each opening favours."""
    return openings.opening_outcomes(read_table(spark, tables, "games"))


OPENING_OUTCOMES_SQL = f"""
SELECT eco, count(*) AS n_games, {sql.OUTCOME_COUNTS},
    (white_wins + draws / 2) / n_games AS white_score,
    avg(ply_count) FILTER (ply_count >= 0) AS mean_ply, count(*) / sum(count(*)) OVER () AS share
FROM games WHERE {sql.FINISHED} AND {sql.VALID_ECO} GROUP BY 1"""


def opening_trends(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten openings per month, with their shares for that month and the previous one."""
    return openings.opening_trends(read_table(spark, tables, "games"))


OPENING_TRENDS_SQL = f"""
WITH ranked AS (
    SELECT month, (row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, eco))::INT AS position,
        eco, count(*) AS n_games, count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
    FROM (SELECT *, date_trunc('month', game_date)::DATE AS month FROM games)
    WHERE {sql.VALID_ECO} AND month IS NOT NULL GROUP BY month, eco
)
SELECT *, (
    SELECT sum(if(earlier.eco = ranked.eco, earlier.share, 0)) FROM ranked AS earlier
    WHERE earlier.month = ranked.month - INTERVAL 1 MONTH) AS previous_share
FROM ranked WHERE position <= 10"""


def opening_tree(spark: SparkSession, tables: str) -> DataFrame:
    """Build the move tree for an opening explorer, twelve half-moves deep.

    Lines seen in fewer than three games are excluded because the sample is too small.
    """
    return openings.opening_tree(read_table(spark, tables, "games"))


OPENING_TREE_SQL = f"""
SELECT array_to_string(moves[:depth], ' ') AS line, depth::INT AS depth, count(*) AS n_games,
    {sql.OUTCOME_COUNTS}, count(*) / any_value(n_before) AS branch_share
FROM (
    SELECT *, count(*) OVER (PARTITION BY depth, moves[:depth - 1]) AS n_before
    FROM (SELECT result, {sql.MOVES} AS moves FROM games WHERE {sql.FINISHED})
    JOIN range(1, 13) AS depths(depth) ON len(moves) >= greatest(depth - 1, 1))
WHERE len(moves) >= depth GROUP BY 1, 2 HAVING count(*) >= 3"""


def move_sequence_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count move trigrams at any stage of a game, keeping those that occur at least five times."""
    return moves.move_sequence_counts(read_table(spark, tables, "games"))


MOVE_SEQUENCE_COUNTS_SQL = f"""
WITH played AS (
    SELECT row_number() OVER () AS game, {sql.MOVES} AS moves FROM games
), listed AS (
    SELECT game, [array_to_string(moves[i:i + 2], ' ') FOR i IN range(1, len(moves) - 1)] AS found
    FROM played
)
SELECT sequence, count(*) AS n, count(DISTINCT game) AS n_games, min(ply)::INT AS first_ply
FROM (SELECT game, unnest(found) AS sequence, generate_subscripts(found, 1) AS ply FROM listed)
GROUP BY 1 HAVING count(*) >= 5"""


def opening_novelties(spark: SparkSession, tables: str) -> DataFrame:
    """Find each game's first deviation from all earlier games and count later games that repeat it."""
    return novelties.opening_novelties(read_table(spark, tables, "games"))


OPENING_NOVELTIES_SQL = f"""
WITH played AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, *, {sql.MOVES} AS moves FROM games
    WHERE game_date IS NOT NULL AND len(moves) > 0
), visits AS (
    SELECT row_id, game_date, depth, md5(array_to_string(moves[:depth], ' ')) AS line
    FROM (SELECT *, generate_subscripts(moves, 1) AS depth FROM played)
), debuts AS (
    SELECT *, count(*) OVER (PARTITION BY line) - count(*) OVER (PARTITION BY line, game_date) AS n_later
    FROM visits QUALIFY game_date = min(game_date) OVER (PARTITION BY line)
), firsts AS (SELECT row_id, min(depth) AS depth, min_by(n_later, depth) AS n_later FROM debuts GROUP BY 1)
SELECT game_no, game_date, coalesce(depth - 1, len(moves))::INT AS known_plies, moves[depth] AS novelty,
    CASE depth % 2 WHEN 1 THEN white WHEN 0 THEN black END AS player, n_later AS n_followers
FROM played LEFT JOIN firsts USING (row_id)"""
