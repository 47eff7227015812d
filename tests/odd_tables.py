"""Small versions of all standard tables, populated with edge-case rows.

All data is synthetic. The malformed lines and documents and the corrupt archives are
intentional.
"""

from __future__ import annotations

import random
from datetime import UTC, datetime
from pathlib import Path

from layover.schemas import (
    AIRPORT_SCHEMA,
    CARRIER_SCHEMA,
    FLIGHT_TABLE_SCHEMA,
    LINE_TABLE_SCHEMA,
)
from layover.sources.archives import DOWNLOAD_TABLE_SCHEMA
from layover.sources.samples import SAMPLE_TABLE_SCHEMA
from layover.sources.xml_files import DOCUMENT_TABLE_SCHEMA
from tests.builders import flight, flight_line, write_table, xml_record, zip_bytes

AIRPORT_CODES = ["HUB"] * 6 + [
    "hub",
    " HUB",
    "AAA",
    "BBB",
    "",
    " ",
    "NA",
    "A&<B",
    'Q"Q',
    "É😀",
    "￥",
]
CARRIER_CODES = ["QQ", "QQ", "qq", "QQ ", "\tQQ", "ZZ", "NA", "", "R&R", "ẞ"]
TIMES = [None, 1, 59, 900, 900, 900, 1230, 2359, 2400, 12345]
DELAYS = [None, -7, 0, 1, 1, 2, 45, 2**31 - 1]
EDGE_CASE_NUMBERS = [
    "12.5",
    " 7",
    "+5",
    "",
    "NA",
    "007",
    "2147483648",
    "-2147483648",
    "٣",
    "1e2",
    "-",
    "5 ",
]


def _with_ids(rows: list[tuple]) -> list[tuple]:
    return [(3 * i - 5, *row) for i, row in enumerate(rows)]


def _random_flight(rng: random.Random) -> dict:
    choice = rng.choice
    return flight(
        flight_year=choice([2007, 2007, 2008]),
        flight_month=choice([1, 1, 2, 10, 12]),
        day_of_month=choice([1, 1, 28]),
        day_of_week=rng.randint(1, 7),
        dep_time=choice(TIMES),
        sched_dep_time=choice(TIMES),
        arr_time=choice(TIMES),
        carrier=choice(CARRIER_CODES),
        flight_num=choice([None, "1", "2", "NA", ""]),
        tail_num=choice([None, "", "000000", "T1", "T1", "T1", "t1", "T2", "😀", "￥"]),
        arr_delay=choice(DELAYS),
        dep_delay=choice(DELAYS),
        origin=choice(AIRPORT_CODES),
        dest=choice(AIRPORT_CODES),
        distance=choice([None, 100, 2500]),
        taxi_out=choice([None, 5, 9, 30]),
        cancelled=choice([None, 0, 0, 1, 2]),
        cancellation_code=choice([None, None, "A", "B", "C", "D", "a", "B "]),
        diverted=choice([None, 0, 0, 1]),
        weather_delay=choice(DELAYS),
    )


def _flights(rng: random.Random) -> list[dict]:
    duplicates = [
        flight(origin="HUB", dest="HUB", dep_time=1200, arr_time=800, arr_delay=9)
    ] * 60
    flights = [_random_flight(rng) for _ in range(420)] + duplicates
    ids = rng.sample(range(-50, 5000), len(flights))
    return [
        {"record_id": record_id, **values} for record_id, values in zip(ids, flights)
    ]


def _flight_lines(rng: random.Random) -> list[tuple]:
    lines = [flight_line(**_random_flight(rng)) for _ in range(200)]
    for column in (
        "dep_time",
        "arr_delay",
        "dep_delay",
        "cancelled",
        "flight_month",
        "day_of_week",
    ):
        lines += [flight_line(**{column: text}) for text in EDGE_CASE_NUMBERS]
    dates = [
        (2004, 2, 29),
        (2005, 2, 29),
        (1900, 2, 29),
        (1899, 12, 31),
        (2100, 1, 1),
        (2005, 0, 1),
    ]
    dates += [
        (1900, 1, 1),
        (2099, 12, 31),
        ("+2005", "03", "031"),
        (2005, 4, 31),
        (2**31 - 1, 1, 1),
    ]
    lines += [
        flight_line(flight_year=y, flight_month=m, day_of_month=d) for y, m, d in dates
    ]
    lines += [
        "",
        " ",
        "Year,Month",
        "YEAR",
        "yearly,1",
        " Year,Month",
        "," * 28,
        flight_line() + ",",
    ]
    lines += [flight_line()[:40], flight_line() * 2, flight_line(flight_year="yEaR")]
    lines += [flight_line(origin="A\x01\x0bB", dest="]]>", carrier=" &amp; ")]
    rng.shuffle(lines)
    files = [
        ("_late.csv", datetime(2008, 12, 30, tzinfo=UTC)),
        ("a b+c%20.gz", datetime(2007, 3, 1, tzinfo=UTC)),
        ("é:[1].csv", datetime(2007, 3, 1, tzinfo=UTC)),
    ]
    return _with_ids([(*rng.choice(files), line) for line in lines])


def _airports() -> list[tuple]:
    names = [
        ("HUB", "Old Hub"),
        ("HUB", 'Hub, "Main" & Co '),
        ("AAA", "First"),
        ("AAA", None),
    ]
    names += [
        ("hub", "back\\slash\\"),
        (None, "Nowhere"),
        ("", '"'),
        ("S", '""'),
        ("b", " "),
    ]
    names += [
        ("É😀", '","'),
        ("ISLE", ""),
        ("deep", "#1"),
        ("STRASSE", "NA"),
        ("iata", "null"),
    ]
    return _with_ids(
        [(code, name, "Town", None, "Land", 1e-7, -93.123456) for code, name in names]
    )


def _carriers() -> list[tuple]:
    names = [
        ("QQ", "Old Air"),
        (" qq", "\t Straße Air, Inc. "),
        ("ZZ", "Zed"),
        ("zz", None),
    ]
    return _with_ids(
        [*names, (None, None), ("", "Blank"), ("R&R", '"R" and R'), ("ß", "Sharp")]
    )


def _delay_xml() -> list[tuple]:
    records = [
        xml_record(),
        xml_record(),
        xml_record(month="13", origin="", destination=" ", carrier="A&amp;&lt;B "),
        xml_record(arrdelay="+2147483647", remark="extra"),
        xml_record(key=None, origin="a,b\nc", carrier='"😀\\'),
        xml_record(carrier=None),
        xml_record(carrier=None, Carrier="QQ"),
        xml_record().replace("</rec>", "<year>NA</year></rec>"),
        *[xml_record(depdelay=text) for text in EDGE_CASE_NUMBERS],
    ]
    return [
        ("all#1.xml", "<recs>\n" + "\n".join(records) + "\n</recs>\n\t"),
        ("many.xml", "<recs>" + "".join(records * 30) + "</recs>"),
        ("cut.xml", "<recs>" + xml_record() + xml_record().removesuffix("</rec>")),
        ("no-root-end.xml", "<recs></rec>" + xml_record()),
        ("bare.xml", "<recs></recs>"),
        ("empty.xml", ""),
    ]


def _zip_downloads() -> list[tuple]:
    entries = [
        ("a.txt", b"one two  one"),
        ("a.txt", b"two"),
        ("dir/", b""),
        ("dir/É.TXT", b""),
    ]
    archive = zip_bytes(
        [*entries, ("latin.txt", b"caf\xe9"), ("in.zip", zip_bytes(entries))]
    )
    base_url = "https://files.example"
    return _with_ids(
        [
            (f"{base_url}/a/same.zip", None),
            (f"{base_url}/b/same.zip", None),
            (f" {base_url}/c/same.zip\t", archive),
            (f"{base_url}/c/same.zip", zip_bytes([])),
            (f"{base_url}/d/same.zip", None),
            (f"{base_url}/Same.zip", archive[:-9]),
            (f"{base_url}/_odd name:%41?.gz", b""),
            (f"{base_url}/never.zip", None),
            ("plain", b"<html>not found</html>"),
            *[
                (url, archive)
                for url in (f"{base_url}/", f"{base_url}/..", ".", "", " \t")
            ],
        ]
    )


def _enrolment_lines(rng: random.Random) -> list[tuple]:
    choice = rng.choice
    ids = [
        "1",
        "1",
        "1",
        "2",
        "3",
        " 1",
        "",
        " ",
        '"',
        '""',
        '"1"',
        'a"b',
        "\\",
        '\\"',
        "NA",
        "#",
    ]
    dates = ["2017-10-01"] * 4 + [
        "2016-02-29",
        "2017-02-29",
        "2017-1-01",
        "1899-12-31",
        "",
        " ",
    ]
    lines = [
        f"{choice(ids)},nick,1990-01-01,f,{choice(['North', 'South', ''])},,"
        f"{choice(ids)},{choice(ids)},{choice(dates)}{choice(['', '', ',,', ',more'])}"
        for _ in range(400)
    ]
    lines += [
        "",
        " \t",
        ",,,",
        "short,line",
        '1,"Doe, Jo",1990-01-01,f,North,,1,1,2017-10-01',
    ]
    return [(choice(["b.csv", "a.csv"]), line) for line in lines]


def _text_lines(rng: random.Random) -> list[tuple]:
    lines = [
        "",
        " ",
        "\t",
        "\x0b",
        " \x0c ",
        " lead",
        "trail ",
        "a\x0bb",
        "a\xa0b",
        "a\x0cb  c",
    ]
    lines += [
        "k\tv\tw",
        "\tv",
        "k\t",
        "7",
        "a1",
        "٣",
        "x²",
        "e\N{COMBINING ACUTE ACCENT}1",
        "a1 ",
    ]
    lines += [
        "İz",
        "ẞ",
        "Σ",
        "😀 ￥",
        "a\x85b",
        "a1\N{LINE SEPARATOR}",
        'say "NA" \\',
        "NA",
        "\x00",
    ]
    lines += ["\N{BYTE ORDER MARK}marked", "long " * 3000]
    rows = [(rng.choice([".hidden", "b c.txt"]), rng.choice(lines)) for _ in range(150)]
    return _with_ids(
        [("marked.txt", lines[-2]), *[("marked.txt", line) for line in lines], *rows]
    )


def _route_lines() -> list[tuple]:
    lines = [
        "S\t0:A,B,,A,S::1",
        "S\t200000000:C,::0",
        "T\t5:B:X,Y,:+1",
        "A\t199999999:B,D,S::0",
    ]
    lines += [
        "B\t-1:D,a,straße::0",
        "D\t0:DEEP, D,::3",
        "ISLE\t0:isle2,S::0",
        "isle2\t0:ISLE::0",
    ]
    lines += [
        "",
        "X 0:S::1",
        "\t0:S::1",
        "X\t0:S:1",
        "X\t0:S::1:",
        "X\t0:S\t::1",
        "X\tNA:S::1",
    ]
    return _with_ids([(line,) for line in [*lines, "X\t2147483648:S::1", "X\t0:S:: 1"]])


def _sample_lines(rng: random.Random) -> list[tuple]:
    choice, rows = rng.choice, []
    for _ in range(240):
        point = " ".join(
            choice(["0", "-0.0", "1", "+1.00", "2", "10", "0.1"]) for _ in range(4)
        )
        point = choice([point, point, "1 1 1 1"])
        rows.append(
            (
                "measures",
                f"{point} {choice(['a', 'B', 'c3', 'é', 'a'.center(3, chr(34))])}",
            )
        )
        traits = [choice(["", "NA", "x", "x", "y"]) for _ in range(5)] + [
            choice("pqrstuvw")
        ]
        rows.append(
            (
                "traits",
                ",".join([*traits, choice(["one", "one", "Two", "7", "😀", "￥"])]),
            )
        )
        features = [round(rng.uniform(-2, 2), 2) for _ in range(4)]
        target = round(1 + features[0] - 2 * features[3] + rng.random(), 3)
        rows.append(("yields", ",".join(map(str, [*features, target]))))
    rows += [("measures", f"{sign}999999999.5 0 0 0 far") for sign in "+-"]
    rows += [
        ("measures", line)
        for line in ("", '1 1 1 1 ""', "1 1 1  1 a", "1. 1 1 1 a", "1 1 1 1")
    ]
    rows += [
        ("traits", line) for line in ("", ",,,,,,", ",,,,,rare,only", "x,x,x,x,x,x,x,x")
    ]
    rows += [
        ("yields", line) for line in ("1,1,1,1,NaN", "1,1,1,1", "1234567890,1,1,1,1")
    ]
    rows.append(("other", "1,1,1,1,1"))
    return _with_ids(
        [
            (dataset, choice(["big"] * 6 + ["mid", "mid", "x"]), line)
            for dataset, line in rows
        ]
    )


def _probe_lines() -> list[tuple]:
    lines_by_dataset = {
        "measures": [
            "1 1 1 1",
            "1 1 1 1",
            "-0 0 0 0",
            "0.5 0.5 1.5 6",
            "900000000 0 0 0",
            "1 1 1",
        ],
        "traits": [
            "x,x,x,x,x,p",
            ",,,,,rare",
            "?,?,?,?,?,?",
            "y,NA,?,,x,rare",
            "y,y,y,y,y,w",
            "x",
        ],
        "yields": ["0,0,0,0", "1,-2,3.5,+4", "1,-2,3.5,+4", "NA,1,1,1", ""],
    }
    return _with_ids(
        [
            (dataset, line)
            for dataset, lines in lines_by_dataset.items()
            for line in lines
        ]
    )


def _matrix_lines(rng: random.Random) -> list[tuple]:
    def make_vector_line(tag: str, index: object, length: int = 24) -> str:
        values = [str(round(rng.uniform(-9, 9), 2)) for _ in range(length)]
        return ",".join([tag, *values, str(index)])

    lines = [
        make_vector_line("A", index) for index in (1, 4, 1, "+2", "-0", -1, "NA", 2**31)
    ]
    lines += [
        make_vector_line("B", 3),
        make_vector_line("a", 1),
        make_vector_line("", 3),
        make_vector_line("AA", 5),
        make_vector_line("A", 9, 23),
    ]
    return _with_ids([(line,) for line in [*lines, "", "A," + "0," * 24 + "6"]])


def write_edge_case_tables(output_dir: Path, with_rows: bool = True) -> str:
    """Write every standard table to `output_dir`. If `with_rows` is false, write only the schemas."""
    rng = random.Random(7)
    id_schema = {"line_id": "bigint"}
    line_schema = {**id_schema, "line": "string"}
    keys = [None, 1, 1, 1, 2, 3]
    tables = {
        "flights": (FLIGHT_TABLE_SCHEMA, _flights(rng)),
        "flight_lines": (LINE_TABLE_SCHEMA, _flight_lines(rng)),
        "airports": (id_schema | AIRPORT_SCHEMA, _airports()),
        "carriers": (id_schema | CARRIER_SCHEMA, _carriers()),
        "delay_xml": (DOCUMENT_TABLE_SCHEMA, _delay_xml()),
        "zip_downloads": (DOWNLOAD_TABLE_SCHEMA, _zip_downloads()),
        "enrolment_lines": (
            {"file_name": "string", "line": "string"},
            _enrolment_lines(rng),
        ),
        "text_lines": (
            {**id_schema, "file_name": "string", "line": "string"},
            _text_lines(rng),
        ),
        "route_lines": (line_schema, _route_lines()),
        "sample_lines": (SAMPLE_TABLE_SCHEMA, _sample_lines(rng)),
        "probe_lines": (
            {**id_schema, "data_set": "string", "line": "string"},
            _probe_lines(),
        ),
        "matrix_lines": (line_schema, _matrix_lines(rng)),
        "lineitem": (
            {"l_orderkey": "bigint", "l_partkey": "bigint", "l_returnflag": "string"},
            [
                (key or 9, key, flag)
                for key in keys
                for flag in (None, "A", "a", "A ", "R", "N")
            ],
        ),
        "orders": ({"o_orderkey": "bigint"}, [(1,), (2,), (7,)]),
        "part": ({"p_partkey": "bigint"}, [(1,), (3,), (7,)]),
    }
    for name, (schema, rows) in tables.items():
        write_table(output_dir, name, schema, rows if with_rows else [])
    return str(output_dir)
