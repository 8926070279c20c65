"""Generate a small random site dataset from edge-case values.

All data is synthetic, including the malformed JSON and the invalid bytes. The value pools are
small so that ids, terms and paths collide often.
"""

import json
import random
import unicodedata

from tests.support import at


def to_nfd(text: str) -> str:
    return unicodedata.normalize("NFD", text)


COURSE_IDS = [
    None,
    "",
    "art",
    "ART",
    " art",
    "bio",
    "chem",
    "dance",
    "econ",
    "null",
    "지도",
]
ASSIGNMENT_IDS = [None, "", "a", "b", "c", "d", "e"]
WORDS = [
    "map",
    "Map",
    "heatmap",
    "nap",
    "실험",
    "실습",
    "노트",
    to_nfd("노트"),
    "100%",
    "a_b",
    "🌱x",
    "<b>",
    "R&D",
    "&amp;",
    "line\nbreak",
    "x",
    "supercalifragilistic",
]
TAGS = [
    None,
    "",
    " ",
    "map",
    " MAP ",
    "Map",
    "실험",
    to_nfd("실험"),
    "ab",
    "cd",
    "🌱",
    "ｚ",
]
TERMS = [
    None,
    "",
    "\t\u00a0",
    " MaP ",
    "ap",
    "mab",
    "ma",
    "maps",
    "실험",
    to_nfd("실험"),
    "노트",
    "실",
    "%",
    "_",
    "bc",
    "ab cd",
    "zzz",
    "\x85map",
    "🌱",
    "y",
    "p 실",
    "califragilistic map",
]
ACCENTS = [
    None,
    "",
    "#336699",
    "#fc5",
    "336#699",
    "##369",
    "red",
    "#12345",
    "#-a+b 5",
    "0x44aa",
    "#1g0000",
    "#abc\n",
    "🌱ab",
]
STORED_PATHS = [
    "md",
    "a.",
    "d/a.py",
    "d/A.PY",
    "d/a. (2).csv",
    "d/a+b%20.txt",
    "d/e/x.PDF",
    "d/e/.f",
    "d/_g.txt",
    "d/q?x#y.md",
    "d/a:b [1]*.gz",
    "v1.0/notes",
    "한/글.md",
    "empty.txt",
    to_nfd("한/글.md"),
    to_nfd("자료/Z.txt"),
    "d/e",
    "/rooted",
    "d//x",
    "../up",
    "long/" + "가" * 86,
    "nul\0.txt",
    "lost/far.bin",
    "Case/File.md",
]
PAGES = [
    f"web/{folder}p{number}.html" for folder in ("", "sub/") for number in range(6)
]
REFERENCED_PATHS = [
    None,
    "",
    "d/e",
    "v1.0",
    "d/",
    "gone.py",
    "자료/Z.txt",
    "자료/z.txt",
    "case/file.md",
    "https://example.org/a b.pdf",
    PAGES[0],
    *STORED_PATHS[:14],
]
COMMANDS = [
    None,
    "",
    "make",
    "cd d",
    'cd  "d/e//" ',
    "cd 자료",
    "cd ",
    'cd "',
    "cd D",
    " cd d",
]
CONTENTS = [
    b"",
    b"plain\r\n",
    "\ufeff\ufeff한".encode(),
    b"\xef\xbb",
    b"a\xe1\x80b\xed\xa0\x80\xff",
]
LINKS = [
    None,
    "d/a.py",
    "d/a.%20(2).csv",
    "d/a+b%2520.txt",
    "d/%61.py",
    "d/a+b%20.txt",
    "%",
    "%FF",
    "%ED%95%9C/%EA%B8%80.md",
    "%ed%95%9c/%ea%b8%80.md",
    "d/e",
    "",
]
OPERANDS = [
    None,
    "",
    " 3 ",
    "-10",
    "+0",
    "-0",
    "007",
    "1_000",
    "1__0",
    "_1",
    "１２",
    "٣.٥",
    "𝟕",
    "1.5",
    ".5",
    "5.",
    ".",
    "1e3",
    "1e",
    "1_0e-1_0",
    "1e999",
    "-1e-999",
    "inf",
    "nan",
    "1d",
    "9223372036854775807",
    "-9223372036854775808",
    "9223372036854775808",
    "0.0078125",
    "1e308",
    "\ufeff3",
    "\x853\u3000",
    "3\n\n",
    "+ 6",
    "0x1F",
    "1,000",
    "-0.0000001",
]
EVENT_GAPS_SECONDS = [
    0,
    0,
    0.5,
    1,
    2,
    2.000001,
    10,
    30,
    30.000001,
    1800,
    1800.000001,
    90000,
]


class EdgeCaseSite:
    """Row generator for every site table, deterministic for a given seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list]:
        return {
            "courses": [
                {"course_pos": pos, **self.course()} for pos in range(29, 1, -2)
            ],
            "course_edits": self.redelivered(
                [self.edit(edit_id) for edit_id in range(90)]
            ),
            "site_files": self.files(),
            "menu_requests": [
                (
                    request_id,
                    self.pick(COURSE_IDS),
                    self.pick(TERMS),
                    self.pick(ASSIGNMENT_IDS),
                )
                for request_id in range(600)
            ],
            "interactions": self.redelivered(self.events()),
            "number_pairs": [
                (
                    pair_id,
                    self.pick([None, "INT", *["int", "mixed"] * 6]),
                    *self.operands(),
                )
                for pair_id in range(1500)
            ],
        }

    def operands(self) -> list:
        return self.random.choices(OPERANDS, k=2)

    def maybe(self, value, null_rate: float = 0.1):
        return None if self.random.random() < null_rate else value

    def some(self, factory, max_size: int) -> list | None:
        return self.maybe(
            [self.maybe(factory()) for _ in range(self.random.randint(0, max_size))]
        )

    def text(self) -> str | None:
        return self.maybe(
            " ".join(self.random.choices(WORDS, k=self.random.randint(0, 3)))
        )

    def reference(self) -> dict:
        random_path = f"own/{self.random.randrange(500)}.py"
        return {
            "label": self.text(),
            "path": self.pick([random_path, self.pick(REFERENCED_PATHS)]),
        }

    def run_group(self) -> dict:
        return {
            "label": self.text(),
            "commands": self.some(lambda: self.pick(COMMANDS), 4),
        }

    def assignment(self) -> dict:
        return {
            "id": self.pick(ASSIGNMENT_IDS),
            "title": self.text(),
            "date": self.pick([None, "", "03·18", "상시"]),
            "summary": self.text(),
            "tags": self.some(lambda: self.pick(TAGS), 4),
            "preview": self.maybe(self.reference(), 0.2),
            "run": self.some(self.run_group, 2),
            "files": self.some(self.reference, 2),
        }

    def course(self) -> dict:
        return {
            "id": self.pick(COURSE_IDS),
            "code": self.pick([None, "", "01", "02", "<i>"]),
            "name": self.text(),
            "summary": self.text(),
            "accent": self.pick(ACCENTS),
            "tags": self.some(lambda: self.pick(TAGS), 3),
            "assignments": self.some(self.assignment, 9),
        }

    def edit(self, edit_id: int) -> tuple:
        course = self.course()
        valid_json = json.dumps(course, ensure_ascii=self.pick([True, False]))
        malformed_bodies = [
            None,
            "",
            "null",
            valid_json[:-9],
            f"[{valid_json}]",
            valid_json + "}",
            valid_json * 2,
            valid_json[:-1] + ",}",
        ]
        type_mismatches = [
            {"code": 7},
            {"tags": "map"},
            {"assignments": [{"run": [{"commands": {}}]}]},
        ]
        edge_case_bodies = malformed_bodies + [
            json.dumps(course | override) for override in type_mismatches
        ]
        op = self.pick([None, "UPSERT", *["delete"] * 4, *["upsert"] * 10])
        body = self.pick(
            [valid_json, valid_json, valid_json, self.pick(edge_case_bodies)]
        )
        return (
            edit_id,
            at(self.random.randrange(12) * 90000),
            self.random.randrange(12),
            op,
            body,
        )

    def files(self) -> list[tuple]:
        def generate_page() -> bytes:
            prefixes = [
                "",
                "./",
                "../",
                "sub/",
                "../../../",
                "sub/../",
                "/",
                "x//../../",
            ]
            hrefs = [
                f"{self.pick(prefixes)}p{self.random.randrange(6)}.html"
                for _ in range(4)
            ]
            links = "".join(f'<a href="{href}">' for href in hrefs)
            return (
                f'{links}<img src="../../lost/far.bin"><a href="p5.html'.encode()
                + b"\xff"
            )

        stored_files = [(path, self.pick(CONTENTS)) for path in STORED_PATHS]
        return stored_files + [(path, generate_page()) for path in PAGES]

    def events(self) -> list[tuple]:
        args_by_kind = {
            "select_course": [*COURSE_IDS, "unknown"],
            "search": TERMS,
            "select_assignment": ASSIGNMENT_IDS,
            "open_file": LINKS,
            "copy_command": COMMANDS,
            "Search": TERMS,
            None: TERMS,
        }
        elapsed_seconds, events = {}, []
        for event_id in self.random.sample(range(10_000), 1500):
            # Session 0 is a hot key (a shared kiosk), and session 1 is almost entirely searches.
            session_id = self.pick([0, 0, 1, *self.random.choices(range(-5, 40), k=3)])
            weights = (
                [1, 90, 1, 0, 1, 0, 0] if session_id == 1 else [6, 14, 7, 3, 4, 1, 1]
            )
            kind = self.random.choices(list(args_by_kind), weights)[0]
            elapsed_seconds[session_id] = elapsed_seconds.get(
                session_id, 0
            ) + self.pick(EVENT_GAPS_SECONDS)
            delay = self.pick([0, 0, 0, 0, 0, 0, -1, 60, 61, 200000])
            timestamps = self.maybe(at(elapsed_seconds[session_id]), 0.02), at(
                elapsed_seconds[session_id] + delay
            )
            arg = self.pick(args_by_kind[kind])
            events.append(
                (event_id, self.maybe(session_id, 0.02), *timestamps, kind, arg)
            )
        return events

    def redelivered(self, rows: list) -> list:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        return self.random.sample(rows, len(rows))
