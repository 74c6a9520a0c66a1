"""DuckDB SQL fragments shared by the query modules."""

TAG_LINE_PATTERN = r"""'^\[([A-Za-z0-9_]+) "((?:[^"\\]|\\.)*)"\]'"""
FINISHED = "result IN ('1-0', '0-1', '1/2-1/2')"
COUNTABLE = "NOT regexp_matches(result, '[a-z]')"
VALID_ECO = "regexp_full_match(eco, '[A-E][0-9][0-9]')"
VALID_TIME = "regexp_full_match(game_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')"
OUTCOME = """CASE result
    WHEN '1-0' THEN 'White' WHEN '0-1' THEN 'Black' WHEN '1/2-1/2' THEN 'Draw' ELSE result END"""
WHITE_SCORE = "CASE result WHEN '1-0' THEN 1 WHEN '0-1' THEN 0 WHEN '1/2-1/2' THEN 0.5 END::DOUBLE"
OUTCOME_COUNTS = """
    count(*) FILTER (result = '1-0') AS white_wins,
    count(*) FILTER (result = '0-1') AS black_wins,
    count(*) FILTER (result = '1/2-1/2') AS draws"""
SCORE_COUNTS = """
    count(*) AS n_games,
    count(*) FILTER (score = 1) AS wins,
    count(*) FILTER (score = 0) AS losses,
    count(*) FILTER (score = 0.5) AS draws"""


def words(text: str) -> str:
    """Return SQL that splits `text` on whitespace into a list of words."""
    return rf"regexp_extract_all({text}, '[^ \t\n\r\f]+')"


_MOVETEXT_WITHOUT_COMMENTS = r"regexp_replace(movetext, '\{[^}]*\}?', ' ', 'g')"
MOVES = f"[rtrim(t, '!?') FOR t IN {words(_MOVETEXT_WITHOUT_COMMENTS)} IF regexp_matches(t, '^[A-Za-z]')]"


def tag(text: str, tag_name: str) -> str:
    """Return SQL that extracts the first value of a PGN tag from `text`."""
    return rf"""[
        regexp_extract(l, {TAG_LINE_PATTERN}, 2) FOR l IN regexp_split_to_array({text}, '\r\n|\r|\n')
        IF regexp_extract(l, {TAG_LINE_PATTERN}, 1) = '{tag_name}'][1]"""


def parse_unsigned_int(text: str, data_type: str = "INT") -> str:
    """Return SQL that casts a digits-only string to `data_type`, or NULL if it is invalid."""
    return f"try_cast(regexp_extract({text}, '^[0-9]+$') AS {data_type})"


def parse_pgn_date(text: str) -> str:
    """Return SQL that parses a `yyyy.MM.dd` string as a date, or NULL if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({text}, '\d\d\d\d\.\d\d\.\d\d') AND {text} > '0001'
        THEN try_strptime({text}, '%Y.%m.%d')::DATE END"""


def half_even(value: str, places: int = 2) -> str:
    """Return SQL that rounds a double's exact binary value half-even."""
    return f"printf('%.{places}f', {value})::DOUBLE"


def half_up(value: str) -> str:
    """Return SQL that rounds a double half-up to two decimal places."""
    return f"floor(({value}) * 100 + 0.5) / 100"


def format_decimal(value: str, places: int = 2) -> str:
    """Return SQL that formats a double without trailing zeros."""
    return f"rtrim(rtrim(printf('%.{places}f', {value}), '0'), '.')"


def rates(round_fn=str) -> str:
    """Return SQL that computes win, loss and draw rates from the `SCORE_COUNTS` columns."""
    return f"""
    {round_fn("wins / n_games")} AS win_rate,
    {round_fn("losses / n_games")} AS loss_rate,
    {round_fn("draws / n_games")} AS draw_rate"""


def explode_sides(games: str) -> str:
    """Return a subquery with one row per game and side, adding `player`, `opponent`, `color` and `score`."""
    return f"""(
    SELECT *, white AS player, black AS opponent, 'white' AS color, {WHITE_SCORE} AS score
    FROM {games}
    UNION ALL
    SELECT *, black, white, 'black', 1 - {WHITE_SCORE} FROM {games})"""


def assemble_game_texts(lines: str) -> str:
    """Return a subquery that groups numbered lines into games.

    Each row has the game's `lines` and a `tags` map with the first value of each tag.
    """
    return f"""(
    WITH pieces AS (
        SELECT *, nullif(regexp_extract(value, {TAG_LINE_PATTERN}, 1), '') AS tag,
            count(*) FILTER (starts_with(value, '[Event '))
                OVER (PARTITION BY file_name ORDER BY line_no) AS piece
        FROM {lines}
    ), marked AS (
        SELECT *, tag IS NOT NULL
            AND line_no = min(line_no) OVER (PARTITION BY file_name, piece, tag) AS counts
        FROM pieces
    )
    SELECT file_name, min(line_no) AS first_line, list(value ORDER BY line_no) AS lines,
        map_from_entries(list((tag, regexp_extract(value, {TAG_LINE_PATTERN}, 2))) FILTER (counts)) AS tags,
        string_agg(value, ' ' ORDER BY line_no) FILTER (tag IS NULL AND value <> '') AS movetext,
        tags['White'] AS white, tags['Black'] AS black, tags['Result'] AS result,
        {parse_unsigned_int("tags['PlyCount']")} AS ply_count
    FROM marked GROUP BY file_name, piece HAVING count(tag) > 0)"""


PLAYER_SIDES = f"""(
    SELECT *, if(color = 'white', white_elo, black_elo) AS elo
    FROM {explode_sides("games")} WHERE player NOT IN ('', '?'))"""
ARCHIVE_GAMES = assemble_game_texts("pgn_lines")
UPLOADS = r"(SELECT * REPLACE (regexp_replace(content, '^\x{FEFF}', '') AS content) FROM pgn_files)"
UPLOAD_LINES = rf"""(
    SELECT file_name, line_no, value
    FROM (SELECT *, regexp_split_to_array(content, '\r\n|\r|\n') AS cut FROM {UPLOADS}),
        unnest(cut) WITH ORDINALITY AS lines(value, line_no)
    WHERE line_no < len(cut) OR value <> '')"""
UPLOAD_GAMES = assemble_game_texts(UPLOAD_LINES)
DELIVERIES = f"""(
    SELECT *, {tag("pgn", "White")} AS white, {tag("pgn", "Black")} AS black,
        {tag("pgn", "Result")} AS result, {parse_unsigned_int(tag("pgn", "PlyCount"))} AS ply_count,
        received_at > sent_at + INTERVAL 2 HOUR AS is_late
    FROM game_feed)"""
