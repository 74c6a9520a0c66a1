"""A small synthetic test dataset of deliberately malformed rows, generated from a fixed seed.

Covers nulls in every nullable column, duplicate rows, ties, malformed tags, extreme values, unusual
line endings and file names, and gaps in line numbers.
"""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from tests.builders import write_rows

BOM = "\N{BYTE ORDER MARK}"
NAMES = ["ann", "bob", "cy"] * 5
NAMES += [
    "",
    "?",
    " ? ",
    "Ann",
    " ann",
    "ANN\t",
    "dee_7",
    "White Knight",
    "Black Swan",
    "a [TD]",
    "x}y",
]
NAMES += [
    r"say \"hi\"",
    "Zoë",
    "Zoe\N{COMBINING DIAERESIS}",
    "ZOË",
    "\N{MAHJONG TILE RED DRAGON}",
    "ｚ",
]
NAMES += ["Result 0-1", "one\N{LINE SEPARATOR}two", "ann white"]

RESULTS = ["1-0", "0-1", "1/2-1/2"] * 6 + [
    "*",
    "*",
    "",
    "unknown",
    "0-0",
    "½-½",
    "1-0 ",
    "1-0 ff",
    "DRAW",
]

NUMBERS = [
    "40",
    "40",
    "9",
    "009",
    "0",
    "",
    "+7",
    "-3",
    " 5",
    "٣",
    "1e2",
    "2147483647",
    "2147483648",
]
NUMBERS += ["0" * 30 + "12", "9" * 19]

DATES = [
    "2021.03.04",
    "2024.02.29",
    "2023.02.29",
    "????.??.??",
    "2022.??.??",
    "0000.01.01",
    "2021.3.4",
    "",
]
TIMES = [
    "10:00:00",
    "10:00:00",
    "00:00:00",
    "23:59:59",
    "24:00:00",
    "9:00:00",
    "10:00:00\n",
    "10:60:00",
]
CODES = (
    ["A00", "B22", "E99"] * 4
    + [f"C{code}" for code in range(10, 22)]
    + ["?", "a00", "F00", "A00\n"]
)

TOKENS = [
    "e4",
    "e4",
    "e5",
    "e5",
    "Nf3!?",
    "O-O",
    "exd8=Q+",
    "Qh5#",
    "$2",
    "2.",
    "3.d4",
    "a!b?",
    "é4",
    "b!!",
]
TOKENS += [
    "{good}",
    "{a {b} c}",
    "Kd1{x}Kd2",
    "}",
    "\f",
    "\vRa1",
    "\xa0Bb2",
    "{White plans 1-0}",
]

GAME_ENDINGS = [
    "{White resigns} 0-1",
    "{Black resigns}1-0 ",
    "{Black White flag} 1-0",
    "{} *",
]
GAME_ENDINGS += [
    "{agreed}\t1/2-1/2",
    "1-0",
    "x1-0",
    "{never closed 1-0",
    "{mate} 1-0 $1",
    "{White } 0-1",
]
GAME_ENDINGS += ["1-0\v", ""]

MALFORMED_LINES = [
    "",
    "",
    "% remark",
    "[Event ",
    '[Event "cut',
    "[Event x]",
    '[EventDate "2021.01.01"]',
    '"]',
    'x"]',
    ' [Result "1-0"]',
    '[Result "0-1"]\\',
    '[Result "1-0',
    '[Result "1-0"] [ECO "A00"]',
    '[result "1-0"]',
    '[White "eve"] [Black "fay"] [Result "0-1"]',
    '[White "a"b"]',
    '[White "tail\\"]',
    '[Black  "two"]',
    '[Event [Result "0-1"]',
    '[Event "[White "glued"]',
    'n[Result "*"]/[Result "1-0"]',
    '[My_Tag9 ""]',
    f'{BOM}[Result "1-0"]',
    'x\x85[Result "0-1"]',
    '[Result "1-"]0"]',
    "Result 1-0 0-1 } White won Result 1-0",
]

FILE_NAMES = [
    "a.pgn",
    "club night.pgn",
    "tournée.pgn.gz",
    "50%+more.pgn",
    "_hidden.pgn",
    ".dot.pgn.gz",
]
FILE_NAMES += [
    "10:30 [a]*{b}.txt",
    "in/folder.pgn",
    "x=1",
    "007",
    "7",
    "A.PGN",
    "b.GZ",
    "c.bz2",
    "",
]

START = datetime(2024, 1, 1, tzinfo=UTC)


class EdgeCaseTables:
    """Generate edge-case rows, with one method named after each table."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._pick = self._random.choice

    def _or_null(self, value):
        return None if self._random.random() < 0.06 else value

    def _movetext(self) -> str:
        opening = ["1.", "e4", "e5", "2.", "Nf3", *["a3", "a6"] * 6][
            : self._pick([0, 2, 3, 5, 17])
        ]
        extra_tokens = self._random.choices(TOKENS, k=self._pick([0, 2, 9]))
        return " ".join([*opening, *extra_tokens, self._pick(GAME_ENDINGS)])

    def _game_lines(self) -> list[str]:
        values_by_tag = {
            "Event": ["Open", "?", ""],
            "FICSGamesDBGameNo": NUMBERS,
            "White": NAMES,
            "Black": NAMES,
            "WhiteElo": NUMBERS,
            "WhiteIsComp": ["Yes", "yes", "No"],
            "Date": DATES,
            "PlyCount": NUMBERS,
            "Result": RESULTS,
        }
        tags = [
            tag for tag in values_by_tag for _ in range(self._pick([0, 2, *[1] * 10]))
        ]
        lines = [
            *(f'[{tag} "{self._pick(values_by_tag[tag])}"]' for tag in tags),
            "",
            self._movetext(),
            "",
        ]
        for _ in range(self._pick([0, 1, 3])):
            lines.insert(
                self._random.randrange(len(lines)), self._pick(MALFORMED_LINES)
            )
        return lines

    def _file_lines(self, n_games: int) -> list[str]:
        lines = [line for _ in range(n_games) for line in self._game_lines()]
        return lines[self._pick([0, 0, 2, 8, 10]) : len(lines) - self._pick([0, 1, 5])]

    def _text(self, n_games: int) -> str:
        line_endings = self._pick([["\n"], ["\r\n"], ["\r"], ["\n", "\r\n", "\r"]])
        text = "".join(
            line + self._pick(line_endings) for line in self._file_lines(n_games)
        )
        return self._pick(["", "", BOM]) + text[: len(text) - self._pick([0, 0, 1, 7])]

    def pgn_lines(self) -> list[dict]:
        rows = []
        for name in FILE_NAMES:
            line_no = self._pick([0, 0, -70_000, 2**40])
            for line in self._file_lines(self._pick([1, 4, 40])):
                line_no += self._pick([1, 1, 1, 1, 5, 30_000])
                rows.append({"file_name": name, "line_no": line_no, "value": line})
        for index, line in enumerate(MALFORMED_LINES):
            rows.append({"file_name": f"single-{index}", "line_no": 3, "value": line})
        return self._random.sample(rows, len(rows))

    def pgn_files(self) -> list[dict]:
        contents = {name: self._text(self._pick([1, 3, 20])) for name in FILE_NAMES}
        contents |= {
            f"single-{index}.pgn": line for index, line in enumerate(MALFORMED_LINES)
        }
        contents |= {
            "empty.gz": "",
            "mark.pgn": BOM,
            "marks.pgn": BOM * 2,
            "blank.pgn": "\r\n\r",
        }
        contents |= {"ends": "}\n\n}}", "copy.pgn": contents["a.pgn"]}
        year_start = datetime(2023, 1, 1, tzinfo=UTC)
        timestamps = [
            year_start + timedelta(microseconds=offset) for offset in (-1, 0, 10**12)
        ]
        return [
            {
                "file_name": name,
                "uploaded_at": self._pick(timestamps),
                "content": content,
            }
            for name, content in contents.items()
        ]

    def games(self) -> list[dict]:
        dates = [
            date(2021, 1, 31) + timedelta(offset)
            for offset in (0, 0, 1, 29, 30, 150, 335, 365, 900)
        ]
        values_by_column = {
            "game_no": range(120),
            "event": ["Open", "two\r\nlines", ""],
            "site": ["here", 'a "quoted" place'],
            "white": [*NAMES, "line\nbreak"],
            "black": NAMES,
            "white_elo": [0, -5, 1499, 1500, 1550, 2200, 2**31 - 1],
            "black_elo": [0, 1, 1500, 1549, 1900, 2**31 - 1],
            "white_is_comp": [True, False],
            "black_is_comp": [True, False, False],
            "time_control": [
                "60+0",
                "300+3",
                "-",
                "?",
                "40/7200:1800",
                "",
                "9" * 30 + "+1",
            ],
            "game_date": dates,
            "game_time": TIMES,
            "white_clock": ["0:01:00.000"],
            "black_clock": ["0:05:00.000"],
            "eco": CODES,
            "ply_count": [0, 1, 2, 3, 9, 37, 118, -1, 2**31 - 1],
            "result": RESULTS,
            "movetext": ["", " ", "1-0\n", *(self._movetext() for _ in range(60))],
        }
        rows = [
            {
                name: self._or_null(self._pick(values))
                for name, values in values_by_column.items()
            }
            for _ in range(700)
        ]
        renumbered = [
            {**row, "game_no": self._or_null(999), "result": self._pick(RESULTS)}
            for row in rows[:40]
        ]
        return [*rows, *renumbered, *rows[20:60], *rows[:3] * 30, {}, {}]

    def game_feed(self) -> list[dict]:
        offsets = [
            timedelta(minutes=30 * step, microseconds=micros)
            for step in range(40)
            for micros in (0, 0, 1)
        ]
        delays = [timedelta(hours=hours) for hours in (-50, 0, 0, 0, 1, 2, 2, 30)] + [
            timedelta(0, 7200, 1)
        ]
        messages = [
            {
                "game_no": self._or_null(self._random.randrange(90, 150)),
                "sent_at": self._or_null(START + self._pick(offsets)),
                "pgn": self._or_null(
                    self._pick(["\n".join(self._game_lines()), self._text(1)])
                ),
            }
            for _ in range(200)
        ]
        deliveries = self._random.choices([*messages, {"pgn": ""}, {}], k=400)
        return [
            {
                **message,
                "delivery_id": delivery_id,
                "received_at": (message.get("sent_at") or START) + self._pick(delays),
            }
            for delivery_id, message in enumerate(deliveries)
        ]

    def report_lines(self) -> list[dict]:
        keys = ["ann white", "ann black", "ann Black", "ann White", " white", "white"]
        keys += ["", "48", "0048", "Zoë white"]
        delimiters = ["\t"] * 9 + [" "]
        values_by_layout = {
            "count": [
                "5",
                "0",
                "007",
                "9999999999",
                "99999999999",
                "-3",
                "5 ",
                "5\x85",
            ],
            "share": ["5 0.62", "5 1", "5.0 1", "5  1", "5 0,62"],
            "rates": [
                "0.5 0.5 0",
                "1 0 0",
                "0.25 3 12.125",
                "0.5 .5 0",
                "NaN 0 0",
                "1 0",
            ],
            "rates_tabbed": [
                "1.0\t0.0\t0.0",
                "0.4\t0.29\t0.74",
                "1.0\t0.0\t0.0\t",
                "1 0 0",
            ],
            "percent": ["12.5%", "50%", "50", "1.%"],
            "Count": ["5"],
        }
        rows = [
            {
                "report_id": report_id,
                "subject": self._pick(["word", "player", "", "a/b"]),
                "layout": layout,
                "written_at": START + timedelta(days=report_id * 7 % 3),
                "line_no": line_no * 3,
                "value": self._pick(keys)
                + self._pick(delimiters)
                + self._pick([*values_by_layout[layout], ""]),
            }
            for report_id in range(12)
            for line_no, layout in enumerate(
                self._random.choices(list(values_by_layout), k=90)
            )
        ]
        return [
            *rows,
            {
                **rows[0],
                "subject": "nothing",
                "layout": "count",
                "line_no": 1,
                "value": "key\t0",
            },
        ]

    def documents(self) -> list[dict]:
        texts = [
            f"{BOM}a b",
            "a b  a",
            "A\tb,",
            "",
            None,
            "a\vb a\xa0b",
            "x\r\ny\rz\f\n",
            "a b  a",
        ]
        texts += [
            " ".join(self._random.choices([*NAMES, *TOKENS], k=30)) for _ in range(20)
        ]
        return [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]

    def write(self, output_dir: Path) -> Path:
        """Write all tables to `output_dir` as Parquet."""
        for name in (
            "pgn_lines",
            "pgn_files",
            "games",
            "game_feed",
            "report_lines",
            "documents",
        ):
            write_rows(output_dir / f"{name}.parquet", name, getattr(self, name)())
        return output_dir
