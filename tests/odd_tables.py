"""Generate small test tables with frequent edge-case values. All names and corrupted texts are synthetic."""

import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfit.plans.students_sql import FEATURES

STUDENT_SCHEMA = "row_id bigint, " + ", ".join(
    f"{name} int" for name in [*FEATURES.split(", "), "dalc"]
)
SCHEMAS = {
    "reviews": "review_id bigint, hotel_id bigint, posted_at timestamp_ntz, review string, rating int",
    "documents": "doc_id bigint, text string",
    "artists": """
        artist_id bigint, artist_mb string, artist_lastfm string, country string, tags_lastfm string,
        scrobbles_lastfm string""",
    "listing_lines": "line_id bigint, file_id bigint, line string",
    "listing_updates": """
        update_id bigint, listing_id bigint, host_id bigint, district string, neighbourhood string,
        room_type string, price bigint, minimum_nights int, removed boolean, scraped_at timestamp_ntz,
        received_at timestamp_ntz""",
    "price_states": """
        state_id bigint, market string, emitted_at timestamp_ntz, mean_price double, var_price double,
        cnt bigint""",
    "students_train": STUDENT_SCHEMA,
    "students_test": STUDENT_SCHEMA,
    "outside_scores": "score_id bigint, scorer string, row_id bigint, pred double, scored_at timestamp_ntz",
    "dense_points": "point_id bigint, site_id bigint, observed_at timestamp_ntz, x array<double>, y double",
    "sparse_points": "point_id bigint, idx array<int>, vals array<double>, y double",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "saved_models": "model_name string, iters int, lr double, weights array<double>",
}

NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
NAMES = [None, "", " ", "Ash", "ash", "Ash ", "null", "Zoë", "\uffee", "😀"]
INTEGER_TEXTS = [
    *[
        "",
        " ",
        "7",
        " 7 ",
        "\t8\r",
        "+9",
        "-1",
        "0",
        "007",
        "900",
        "1000",
        "4000000000",
    ],
    *[
        "9223372036854775807",
        "9223372036854775808",
        "12.5",
        "12.",
        "1e3",
        "$90",
        "٣",
        "\x017",
        "\xa07",
    ],
]
WORDS = [
    *[
        "Clean",
        "quiet",
        "ROOM",
        "rude",
        "staff",
        "pool",
        "view",
        "id",
        "select",
        "2",
        "007",
        "null",
    ],
    *[
        "Café",
        "check-in",
        "İstanbul",
        "\u212aelvin",
        "ΟΔΟΣ",
        "日本語",
        "😀",
        '"quoted"',
        "back\\slash",
        '\\"',
        "#",
    ],
]
WORD_SEPARATORS = [" ", " ", " ", "  ", ", ", "\n", "\r\n", "\r", "\t", "\xa0"]
TAG_FRAGMENTS = [
    "rock",
    " rock",
    "Rock ",
    "pop",
    "POP",
    "",
    " ",
    "  ",
    "\trock",
    "rock\xa0",
    "Électro",
    "ΟΔΟΣ",
]
HEADERS = [
    "id,name,district,room_type,price,minimum_nights",
    "price,id,name,district",
    "name,minimum_nights,id,price",
    "id,price,name,price",
    "id,name,rate",
    "\ufeffprice,id",
    '"id,price',
    "price",
    "",
]
TEXT_FIELDS = [
    *[
        "plain",
        "",
        " padded ",
        "back\\slash",
        "★",
        '""',
        '"a, b"',
        '"say ""hi"""',
        '"two\nlines"',
    ],
    *['"blank\n\nline, 5,6"', '"\n"', '"""\n"""', "x" * 1100],
]
MALFORMED_FIELDS = ['stray"quote', '"closed" late', ' "padded"', 'a""b', "one,more"]


def write_tables(output_dir: Path, n_rows: int, seed: int = 1) -> str:
    """Write every table as Parquet with about ``n_rows`` rows (empty if 0) and return the output directory."""
    for name, schema in SCHEMAS.items():
        generator = _RowGenerator(f"{seed}{name}")
        rows = getattr(generator, name)(n_rows) if n_rows else []
        generator.shuffle(rows)
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


class _RowGenerator(Random):
    """Random row generator with a method named after each table."""

    def ids(self, n):
        """Return increasing IDs, starting from a negative value, with gaps ranging from 1 to about a trillion."""
        ids = [-(2**41)]
        while len(ids) < n:
            ids.append(ids[-1] + self.choices([1, 3, 70_000, 2**40], [30, 10, 6, 1])[0])
        return ids

    def mostly(self, typical_value, *edge_cases):
        return typical_value if self.random() < 0.85 else self.choice(edge_cases)

    def moment(self):
        boundaries = [
            datetime(2024, 7, 1),
            datetime(2024, 6, 30, 23, 59, 59, 999999),
            datetime(2024, 3, 10, 2, 30),
        ]
        return self.mostly(
            datetime(2024, 1, 1) + timedelta(hours=self.randrange(366 * 24)),
            *boundaries,
        )

    def with_copies(self, rows):
        return (
            rows + self.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 2)
        )

    def text(self):
        words = [
            self.choice([self.choice(WORDS), f"w{self.randrange(150)}"])
            for _ in range(self.randrange(40))
        ]
        return self.mostly(
            "".join(word + self.choice(WORD_SEPARATORS) for word in words),
            None,
            "",
            " ",
            "!!!",
            '"',
        )

    def vector(self, dimension):
        valid = [self.random() for _ in range(dimension)]
        return self.mostly(
            valid,
            None,
            [],
            valid[1:],
            [*valid, 0.5],
            *[[*valid[1:], invalid] for invalid in NON_FINITE_VALUES],
        )

    def reviews(self, n):
        ratings = [None, 0, 1, 2, 3, 4, 5, 5, 10]
        return [
            (
                i,
                self.choice([None, 1, 1, 1, 2, i]),
                self.mostly(self.moment(), None),
                self.text(),
                self.choice(ratings),
            )
            for i in self.ids(n)
        ]

    def documents(self, n):
        return [(i, self.text()) for i in self.ids(n)]

    def artists(self, n):
        rows = []
        for i in self.ids(n):
            raw_tags = [
                self.choice([*TAG_FRAGMENTS, *[f"t{self.randrange(30)}"] * 9])
                for _ in range(self.randrange(9))
            ]
            names = [
                self.choice(NAMES),
                self.choice([*NAMES, *[f"band {self.randrange(40)}"] * 9]),
            ]
            tags = self.mostly(";".join(raw_tags), None)
            rows.append(
                (
                    i,
                    *names,
                    self.choice(NAMES),
                    tags,
                    self.choice([None, *INTEGER_TEXTS]),
                )
            )
        return self.with_copies(rows)

    def listing_lines(self, n):
        lines = []
        for file_id, header in enumerate(HEADERS, start=-1):
            records = [self.record(header) for _ in range(n // 4)]
            lines += [
                (file_id, line) for line in "\n".join([header, *records]).split("\n")
            ]
        lines += [
            (99, HEADERS[0]),
            (-1, "1,inner\nbreak,a,b,4\n2,1"),
            (-1, '2,"never closed,a,b,5,1'),
        ]
        return [(line_id, *line) for line_id, line in zip(self.ids(len(lines)), lines)]

    def record(self, header):
        fields = []
        for name in header.split(","):
            number = self.mostly(str(self.randrange(300)), '"12"', *INTEGER_TEXTS)
            is_text = name in ("name", "district", "room_type")
            well_formed_field = self.choice(TEXT_FIELDS) if is_text else number
            fields.append(
                well_formed_field
                if self.random() < 0.97
                else self.choice(MALFORMED_FIELDS)
            )
        return self.mostly(",".join(fields), ",".join(fields[1:]), header, "")

    def listing_updates(self, n):
        rows = []
        for i in self.ids(n):
            scraped_at = self.moment()
            delay = timedelta(
                hours=self.choice([-1, 1, 1, 48, 48, 400]),
                microseconds=self.randrange(2),
            )
            attributes = (
                self.choice([None, "", "Old Town", "Old Town"]),
                self.choice(NAMES),
                self.choice([None, "flat"]),
            )
            price = self.mostly(self.randrange(50, 150), None, None, 0, -1, 2500, 2**40)
            booking_fields = (
                price,
                self.choice([None, -1, 0, 1, 30]),
                self.choice([None, False, False, True]),
            )
            entity_ids = self.randrange(n // 3 + 1), self.choice([None, 1, 1, i])
            rows.append(
                (
                    i,
                    *entity_ids,
                    *attributes,
                    *booking_fields,
                    self.mostly(scraped_at, None),
                    scraped_at + delay,
                )
            )
        return self.with_copies(rows)

    def price_states(self, n):
        rows = []
        for i in self.ids(n):
            market = self.choice([None, "", "north", "dear", "dear"])
            mean = self.mostly(
                self.gauss(1e9 if market == "dear" else 100, 50), *NON_FINITE_VALUES
            )
            variance = self.mostly(self.uniform(0, 2500), 0.0, -1.0, *NON_FINITE_VALUES)
            count = self.mostly(self.randrange(1, 500), None, 0, -1, 2**34)
            rows.append(
                (i, market, self.mostly(self.moment(), None), mean, variance, count)
            )
        return rows

    def students_train(self, n, ids=None):
        rows = []
        for i in ids or self.ids(n):
            answers = [
                1,
                self.randrange(15, 23),
                *[self.randrange(5) for _ in range(15)],
                self.randrange(1, 6),
            ]
            null_index = self.mostly(None, 0, 9, 17)
            rows.append(
                (
                    i,
                    *[
                        None if index == null_index else answer
                        for index, answer in enumerate(answers)
                    ],
                )
            )
        return rows

    def students_test(self, n):
        return self.students_train(n, ids=range(n // 4 + 1))

    def outside_scores(self, n):
        rows = []
        for i in self.ids(n):
            row_id = self.choice([None, -5, 0, *[self.randrange(n // 4 + 1)] * 5])
            pred = self.mostly(self.uniform(1, 5), *NON_FINITE_VALUES)
            rows.append(
                (
                    i,
                    self.choice(["", "a/b=c", "Alpha", "alpha"]),
                    row_id,
                    pred,
                    self.moment(),
                )
            )
        return self.with_copies(rows)

    def dense_points(self, n):
        return [
            (
                i,
                self.choice([None, 1, 1, i]),
                self.mostly(self.moment(), None),
                self.vector(3),
                self.label(),
            )
            for i in self.ids(n)
        ]

    def label(self):
        return self.mostly(self.gauss(1, 1), 500.0, *NON_FINITE_VALUES)

    def sparse_points(self, n):
        rows = []
        for i in self.ids(n):
            valid = sorted(
                self.sample([0, 1, 2, 65_535, *self.sample(range(3, 60_000), 3)], 3)
            )
            indices = self.mostly(
                valid,
                None,
                [],
                [1, 1, 2],
                [2, 1, 3],
                [-1, 0, 1],
                [1, 2, 65_536],
                [None, 1, 2],
            )
            rows.append(
                (i, indices, [] if indices == [] else self.vector(3), self.label())
            )
        return rows

    def embeddings(self, n):
        return [(i, self.vector(64), self.choice([None, 0, 1, 2])) for i in self.ids(n)]

    def saved_models(self, n):
        previous = [0.5, 1.6, 0.3, -0.5]
        weights = {
            "current": [0.4, 1.5, -2e-7, -0.6],
            "previous": previous,
            "twin": previous,
            "Current": [1.0] * 4,
        }
        weights |= {"short": previous[1:], "long": [*previous, 1.0], "unfitted": None}
        weights |= {
            f"broken {invalid}": [*previous[1:], invalid]
            for invalid in NON_FINITE_VALUES
        }
        return [(name, None, None, values) for name, values in weights.items()]
