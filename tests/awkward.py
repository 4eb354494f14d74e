"""Generators for small edge-case test tables. All data, including corrupted text, is synthetic."""

import json
import random
from datetime import datetime, timedelta

from vitrine.schema import (
    CATALOGUE_COLUMNS,
    KEY,
    TITLE,
    TYPE_TEXT,
    VALUE_COLUMNS,
    get_published_name,
)

KEYS = (
    *(
        "1987-1",
        "1987-1 ",
        "1987-1\r\n",
        "1987-1\t",
        " 1987-1",
        "1987-1-002",
        "1987-12",
    ),
    *(
        "2001-5,2001-6",
        "2001-5\n2001-6",
        "2001-5__2001-6",
        "2019-",
        "2019-7 to 9",
        "2020-1/a*~%+",
    ),
    *(
        "2020-\U0001f600",
        "2020-\uff5e",
        "\uff11\uff19\uff18\uff17-1",
        "87-1",
        "NA",
        " ",
        "",
        "TBC",
    ),
)
TEXT_FRAGMENTS = (
    *(
        "NA",
        "NA",
        "na",
        "x",
        "X",
        " ",
        "  ",
        "?",
        "??",
        " ???",
        '"',
        '""',
        ",",
        "\\",
        '\\"',
        "#",
    ),
    *(
        "\n",
        "\r\n",
        "\r",
        "\t",
        "\b",
        "\f",
        "\x00",
        "\x0b",
        "\x1f",
        "\x7f",
        "\x85",
        "\xa0",
    ),
    *(
        "{",
        "}",
        "<",
        ">",
        "&",
        "=",
        "'",
        ":",
        "$1",
        "\u2028",
        "\ufeff",
        "\uffff",
        "\uff5e",
    ),
    *(
        "\xe9",
        "e\u0301",
        "\u0130",
        "\u212a",
        "\U0001f600",
        "pots",
        "teapots",
        "rings",
        "1987-12",
    ),
)
TERMS = (
    *(
        "pots",
        "pots",
        "teapots",
        "Pots",
        "rings",
        "earrings",
        "jugs ",
        "a.c",
        "(1+ kg)",
        "\\E",
    ),
    *("\U0001f600", "\xe9", "ring", "", None),
)
CLASSES = ("Metal", "Precious Metal", "Ceramic", "\uff5e", "\U0001f600", "", None)
INTERVALS = (
    "30",
    "30",
    " 45 ",
    "+60",
    "-7",
    "0",
    "365",
    "366",
    "99999",
    "100000",
    "7\n",
    "",
    None,
)
DICTIONARY_LINES = (
    *("term,class,regular,conservation", "pots,Clay,30,+150", "", "  ", "\t", ",,,"),
    *('"rings",Metal,"1,095","7"', "ring,Metal", '"12"" a",B, 4 , 5,6', "#a,b,c,1.0"),
    *("a.c,Metal,,2147483647", "abc,,x,2147483648", '"",Metal,7,""', "x,y,1,\uff11"),
)
BASE_TIMESTAMP = datetime(2024, 7, 1)


def text(rng):
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice((0, 1, 1, 1, 2, 3, 6))))


def random_type_text(rng):
    terms = rng.choices([term for term in TERMS if term] + ["abc", "NA", "RINGS"], k=3)
    return rng.choice(("", " ", " ")).join(terms[: rng.randrange(4)]) + text(rng)


def cells(rng, density):
    return {
        name: text(rng) if rng.random() < density else None for name in VALUE_COLUMNS
    }


def random_csv_row(rng, values):
    def maybe_quote(value):
        needs_quotes = value.startswith('"') or any(char in value for char in ",\r\n")
        if needs_quotes or rng.random() < 0.2:
            return '"' + value.replace('"', '""') + '"'
        return value

    return ",".join(maybe_quote(value or "") for value in values)


def random_csv_body(rng):
    header = [rng.choice((name, name.upper())) for name in CATALOGUE_COLUMNS]
    lines = [
        random_csv_row(
            rng, rng.choice((header, header, header[:-1], header + [""], ["a\nb"]))
        )
    ]
    for _ in range(rng.randrange(8)):
        values = [
            rng.choice((None, rng.choice(KEYS))),
            *cells(rng, 0.3).values(),
            "extra",
            "",
        ]
        lines.append(
            random_csv_row(rng, values[: rng.choice((0, 1, 3, 49, 50, 50, 50, 51, 52))])
        )
    line_sep = rng.choice(("\n", "\r\n"))
    suffix = rng.choice(
        ("", line_sep, line_sep, f'{line_sep}1999-9,"cut ""off,{line_sep}', ',"')
    )
    return rng.choice(("", "", "\ufeff", line_sep)) + line_sep.join(lines) + suffix


def random_stored_document(rng, record):
    stored_record = {**record, **({"shape": text(rng)} if rng.random() < 0.4 else {})}
    document = {
        "id": record[KEY],
        "title": rng.choice((record[TITLE], record[TITLE], "other")),
        "createdDate": rng.choice(
            ["20240229235959", "20240310023000"] * 5
            + [
                "20230229000000",
                "20240101240000",
                "20240101000060",
                "2024010100000",
                None,
            ]
        ),
        "roles": rng.choice(([], ["staff", None], None)),
        "metadata": {
            get_published_name(c): v for c, v in stored_record.items() if v is not None
        },
        "unknown": {"nested": [1, 2]},
    }
    document.pop(rng.choice(["id", "metadata", "title"] + ["unknown"] * 12))
    body = json.dumps(
        document, indent=rng.choice((None, 2)), ensure_ascii=rng.random() < 0.5
    )
    malformed = [
        "",
        "null",
        "{}",
        body[:-1],
        body + "x",
        body + "]",
        f"[{body}]",
        f"{body},{body}",
    ]
    return (
        rng.choice(malformed)
        if rng.random() < 0.2
        else rng.choice((body, f" {body}\n"))
    )


def random_feed_line(rng, line_id):
    offset = timedelta(seconds=rng.randrange(-8, 8), microseconds=rng.choice((0, -1)))
    arrived_at = BASE_TIMESTAMP + offset
    delay = rng.choice((0, 1, 30, 30.000001, 900, -20, None))
    words = rng.choices(
        ["", "a", "A", "b\tc", "\uff5e", "\U0001f600", *map(str, range(60))], k=9
    )
    value = rng.choice((None, "", " ", "  a  ", *[" ".join(words)] * 6))
    sent_at = None if delay is None else arrived_at - timedelta(seconds=delay)
    return line_id, rng.choice("aabbc"), sent_at, arrived_at, value


def random_type_request(rng, request_id):
    value = rng.choice(
        [random_type_text(rng)] * 8 + [None, 12, True, ["pots"], {"pots": 1}]
    )
    body = json.dumps({KEY: rng.choice(("1987-1", 5)), TYPE_TEXT: value})
    malformed = [None, "", "pots", body[:-1], f"[{body}]", body + body, "{}"]
    payload = rng.choice([body] * 12 + malformed)
    return request_id, BASE_TIMESTAMP + timedelta(seconds=rng.randrange(-5, 5)), payload


def vector(rng, vector_id):
    values = [rng.choice((0.0, -0.0, 1.0, rng.gauss(0, 5))) for _ in range(10)] + [
        0.0,
        0.1,
    ]
    indices = [index for index, value in enumerate(values) if value]
    nonzero_values = [values[index] for index in indices]
    malformed = [
        (11, None, values),
        (None, None, values),
        (12, None, None),
        (12, None, values[1:]),
        (12, None, [rng.choice((None, float("nan"), float("-inf"))), *values[1:]]),
        (
            12,
            rng.choice(([1, 1], [2, 1], [0, 12], [-1, 0], [0, None], [0])),
            [1.0, 2.0],
        ),
    ]
    return vector_id, *rng.choice(
        [(12, None, values), (12, indices, nonzero_values)] * 6 + malformed
    )


def tables(seed=7):
    rng = random.Random(seed)
    records = [
        {
            KEY: key,
            **cells(rng, 0.5),
            TYPE_TEXT: rng.choice([None] + [random_type_text(rng)] * 9),
        }
        for key in (*KEYS, *(f"1990-{i}" for i in range(80)))
    ]
    row_ids = {
        rng.randrange(-(2**bits), 2**bits)
        for bits in (8, 16, 40, 63)
        for _ in range(80)
    }
    csv_bodies = ["", "\ufeff", "\r\n", *(random_csv_body(rng) for _ in range(40))]
    feed_lines = [random_feed_line(rng, line_id) for line_id in range(200)]
    requests = [random_type_request(rng, request_id) for request_id in range(150)]
    records_by_filename = {
        f"{record[KEY].strip()}.json": record for record in records[::2] + records[:40]
    }
    records_by_filename |= {f"copy {i}.txt": rng.choice(records) for i in range(20)}
    return {
        "catalogue_rows": [
            {
                "row_id": row_id,
                "sheet_id": rng.randrange(6),
                KEY: rng.choice((None, None, rng.choice(KEYS))),
                **cells(rng, 0.1),
            }
            for row_id in row_ids
        ],
        "catalogue_files": [
            (3 * i, "same.csv", BASE_TIMESTAMP - timedelta(days=rng.randrange(3)), body)
            for i, body in enumerate(csv_bodies + rng.choices(csv_bodies, k=8))
        ],
        "catalogue_records": records,
        "stored_documents": [
            (
                filename,
                BASE_TIMESTAMP - timedelta(days=rng.randrange(2)),
                random_stored_document(rng, record),
            )
            for filename, record in records_by_filename.items()
        ],
        "object_types": [
            (
                entry_id - 5,
                rng.choice(TERMS),
                rng.choice(CLASSES),
                rng.choice(INTERVALS),
                rng.choice((150, 150, 1, 0, -3, 100000, None)),
            )
            for entry_id in range(24)
        ],
        "object_type_lines": list(enumerate(DICTIONARY_LINES, start=4)),
        "thesaurus_terms": list(
            enumerate([None, *TERMS, *(text(rng) for _ in range(60))])
        ),
        "feed_lines": feed_lines + rng.choices(feed_lines, k=30),
        "type_requests": requests + rng.choices(requests, k=20),
        "feature_vectors": [vector(rng, vector_id) for vector_id in range(150)],
        "survey_files": [
            (
                9,
                "other,header\n\n7,3000000000,1e3,False,2024-02-29,2023-02-29,NA,,extra\n,\n",
            ),
            (1, ""),
            (
                2,
                'a,"b,c",a,d.e,`,f,g,\r\n+1,2,3,TRUE,2024-01-01,2024-01-01,1,\r\n-2,"",.5\r\n',
            ),
        ],
        "documents": [
            (doc_id, rng.choice([None] + [" ".join(text(rng) for _ in range(8))] * 5))
            for doc_id in range(60)
        ],
    }
