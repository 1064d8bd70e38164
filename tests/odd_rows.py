"""Edge-case rows to add to the sample tables. All data, including the corrupted text, is synthetic."""

import json
from datetime import date

from tests.support import at, day

LARGE_ID = 2**62
NAN = float("nan")
NBSP = chr(0xA0)
BOM = chr(0xFEFF)
WIDE_SPACE = chr(0x3000)


def _with_sparse_ids(rows):
    """Prepend a sparse 64-bit ID to each row."""
    return [(LARGE_ID + 2**33 * index, *row) for index, row in enumerate(rows)]


def _make_report_series(region, values, first_day=1):
    return [
        (LARGE_ID, region, value, 0, 0, day(n), at(n))
        for n, value in enumerate(values, start=first_day)
    ]


DAILY_REPORTS = _with_sparse_ids(
    [
        (LARGE_ID, "Alder", 10, 0, 0, day(9), at(9)),
        (LARGE_ID, "Alder", 14, 2, 1, day(10), at(10)),
        (LARGE_ID, "Alder", 14, 2, 1, day(10), at(10)),
        (LARGE_ID, "Alder", 16, None, None, day(10), at(70)),
        (LARGE_ID, "Alder", 15, None, 3, day(10), at(13)),
        (LARGE_ID, "Alder", 12, 3, 1, day(11), at(13)),
        (LARGE_ID, "Alder", None, None, None, day(12), at(12)),
        (LARGE_ID, "Alder", 11, 5, 2, day(14), at(14)),
        (LARGE_ID, "Alder", 20, 5, 2, day(13), at(75)),
        (LARGE_ID, "Alder", 7, 1, 1, None, at(3)),
        (LARGE_ID, "Alder", -4, -1, 0, date(2021, 3, 1), at(400)),
        (LARGE_ID, None, 5, 1, 1, day(10), at(10)),
        (LARGE_ID, "", 5, 1, 1, day(10), at(10)),
        (LARGE_ID, "India", None, 1, 1, day(10), at(10)),
        (LARGE_ID, "india", 3, 1, 1, day(10), at(10)),
        (LARGE_ID, "North Orissa", 3, 1, 0, day(10), at(10)),
        (LARGE_ID, "North Odisha", 2, 2, 2, day(10), at(10)),
        (LARGE_ID, 'Say "{"index":{"_index":", \\ Śāl\n𝔸', 9, 1, 0, day(10), at(10)),
        (LARGE_ID, "Nothing known", None, None, None, day(20), at(20)),
        (LARGE_ID, "Zarvath", 1, 0, 0, None, at(20)),
        *_make_report_series("Constant", [7] * 12),
        *_make_report_series("Symmetric", range(1, 14)),
        *_make_report_series("Two values", [0] * 9 + [5] * 3),
        *_make_report_series("Left skewed", [1, *range(90, 104)]),
        *_make_report_series("Doubling", [2**power for power in range(14)]),
        *_make_report_series("Zeros", [0] * 11),
        *_make_report_series("Barely moving", [1_000_000] * 10 + [1_000_001]),
    ]
)

HEADER = "State/UT,Confirmed,Recovered,Deaths,report_date"
CSV_RECORDS = [
    '"Ash, ""Upper""",12.0,"3",,2020-03-01',
    "0,Indexed,5,1,0,2020-03-01",
    "1,2,Too wide,5,1,0,2020-03-01",
    "Too short,5",
    '"Never closed,5,1,0,2020-03-01',
    '"Closed"early,5,1,0,2020-03-01',
    " Padded , 5,12*,-1,2020-3-1",
    "Long,1234567890123456789,123456789012,1.5,2020-02-30",
    '"",,,,',
    "",
    " ",
]
REPORT_FILES = _with_sparse_ids(
    [
        (LARGE_ID, "mixed.csv", at(5), "\n".join(["", HEADER, *CSV_RECORDS])),
        (LARGE_ID, "sparse.csv", at(6), 'report_date,"State/UT"\n31/12/99,Ash'),
        (LARGE_ID, ".hidden.csv", at(6), f"{HEADER}\nHidden,1,1,1,2020-03-01"),
        (LARGE_ID, "_SUCCESS", at(6), ""),
        (LARGE_ID, "header_only.csv", at(60), HEADER + "\r\n"),
        (LARGE_ID, "other.csv", at(60), "state/ut,report_date\nAsh,2020-03-01"),
        (LARGE_ID, "empty.csv", at(60), ""),
        (LARGE_ID, "lost.csv", at(60), None),
        (
            LARGE_ID,
            "split.csv",
            at(61),
            f"{BOM}report_date,State/UT,Confirmed_IN,Confirmed_FN,Recovered,Death\r\n01/03/20,Ash,4,,1,0\r\n\r\n"
            "02/03/20,Ash,5,1,,1\r\n03/03/20,Ash,3,1,2,1\r\n03/03/20,2 more soon,1,1,1,1\r\n",
        ),
    ]
)


def build_status_page(*rows, before=""):
    """Build an HTML status page whose last table contains the given rows."""
    body = "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for row in rows
    )
    return (
        f"<html>{before}<table><tr><th colspan=5>Status</th></tr>{body}</table></html>"
    )


_build_country_feed = "<table></table>" * 7
STATUS_PAGES = _with_sparse_ids(
    [
        (
            LARGE_ID,
            "u",
            at(10, 9),
            build_status_page(
                (1, "Alder", 50, 1, 1), (2, "Birch", 5, 1, 1), ("", "Total #", 55, 2, 2)
            ),
        ),
        (
            LARGE_ID,
            "u",
            at(10, 15),
            build_status_page(
                (1, "Alder *", "1,204 #", "-", ""), (2, "", 3, 0, 0), ("*",) * 5
            ),
        ),
        (LARGE_ID, "u", at(10, 20), build_status_page((1, "Too narrow", 1, 1))),
        (LARGE_ID, "u", at(11, 9), build_status_page((1, "Alder", 60, 1, 1))),
        (LARGE_ID, "u", at(11, 9), build_status_page(("Figures are withheld",) * 5)),
        (
            LARGE_ID,
            "u",
            at(12),
            build_status_page(
                (1, "A*sh#", 4, "1#", "2*", 0),
                (2, "Total", 4, 1, 2, 0),
                before=_build_country_feed,
            ),
        ),
        (LARGE_ID, "u", at(13), build_status_page()),
        (LARGE_ID, "u", at(14), None),
    ]
)


def _history(**records_by_country):
    fields = ["date", "confirmed", "recovered", "deaths"]
    return json.dumps(
        {
            name: [dict(zip(fields, r)) for r in records]
            for name, records in records_by_country.items()
        }
    )


COUNTRY_FEEDS = _with_sparse_ids(
    [
        (
            at(3),
            _history(
                Elm=[
                    ("2020-3-1", 5, 1, 1),
                    ("2020-03-02", 9),
                    ("2020-3-4", 0, 0, 0),
                    ("2020-2-30", 1),
                ]
            ),
        ),
        (
            at(95),
            _history(
                Elm=[
                    ("2020-3-1", 6, None, 2),
                    ("2020-3-2", 8, 4, 1),
                    ("2020-3-3", "7", 1.5, True),
                ],
                Yew=[],
            ),
        ),
        (
            at(4),
            _history(
                **{"Korea,South": [("2020-3-1", 2, 1, 0), (None, 3), ("2020-3-1 ", 50)]}
            ),
        ),
        (
            at(5),
            _history(Cut=[("2020-3-1", 5, 1, 1)], Off=[("2020-3-1", 5, 1, 1)])[:-2],
        ),
        (at(5), _history(Trailed=[("2020-3-1", 5, 1, 1)]) + " and more"),
        (
            at(5),
            '{"Mixed": [{"date": "2020-3-1", "confirmed": 1}], "message": "slow down"}',
        ),
        (at(5), "[]"),
        (at(5), "{}"),
        (at(5), None),
    ]
)


def build_patient_record(patient_number, status, state="Alder", **fields):
    defaults = {"gender": "F", "agebracket": "30", "dateannounced": "1/3/2020"}
    return {
        "patientnumber": patient_number,
        "currentstatus": status,
        "detectedstate": state,
        **defaults,
        **fields,
    }


def feed(*records):
    return json.dumps({"raw_data": records})


CASE_FEEDS = _with_sparse_ids(
    [
        (
            at(2),
            feed(
                build_patient_record("x1", "Hospitalized"),
                {},
                build_patient_record("x2", "Hospitalized"),
                build_patient_record("x2", "Migrated"),
            ),
        ),
        (
            at(95),
            feed(
                build_patient_record(
                    "x1",
                    "Recovered",
                    agebracket="28-35",
                    notes=' "a",\r\nb ',
                    statuschangedate="soon",
                )
            ),
        ),
        (
            at(95),
            feed(
                build_patient_record("x1", "Deceased", agebracket="30\n", extra=1),
                build_patient_record("x3", NBSP + WIDE_SPACE),
            ),
        ),
        (
            at(3),
            feed(
                build_patient_record(" ", "Recovered", notes="no number"),
                build_patient_record("x4", "~", dateannounced="31/2/2020"),
            ),
        ),
        (at(3), feed(build_patient_record("x5", "Recovered"))[:-2]),
        (at(3), '{"raw_data": {"patientnumber": "x6"}}'),
        (at(3), feed()),
    ]
)

_PATIENT = {
    "gender": "F",
    "detected_state": "Alder",
    "current_status": "Recovered",
    "nationality": "Indian",
}
CASE_LIST = [
    {},
    {
        "case_id": LARGE_ID,
        "contracted": f"P{LARGE_ID + 1} , P0{LARGE_ID + 2},P{LARGE_ID}",
    },
    {**_PATIENT, "case_id": LARGE_ID + 1},
    {
        **_PATIENT,
        "case_id": LARGE_ID + 2,
        "age": "007",
        "notes": 'FootHILLS, "x"\\\r\n',
        "diagnosed_date": "2020-3-9",
    },
    {
        **_PATIENT,
        "case_id": LARGE_ID + 2,
        "age": "1000",
        "notes": "HİLLS",
        "diagnosed_date": "8/3/2020\n",
    },
    {
        **_PATIENT,
        "age": "٣",
        "notes": "",
        "diagnosed_date": "1/3/2020",
        "status_change_date": " ",
        "contracted": "P1",
    },
    {"case_id": -3, "contracted": "P99999999999999999999,p1,\tP2"},
    {"case_id": LARGE_ID + 3, "contracted": "P-3"},
]

TEST_REPORTS = [
    (None,) * 6,
    ("Alder", "10-03-20", 0, 1, NAN, NAN),
    ("Alder", "10-03-20", 0, None, 1.0, 0.0),
    ("Alder", "31-12-68", 5, None, None, 0.0),
    ("Alder", "01-01-69", 9, 2, None, 0.0),
    ("Alder", "30-02-20", 9, 2, None, 0.0),
    ("Alder", "2020-03-01 25:00:00", 9, 2, None, 0.0),
    ("Alder", "2020-03-01 23:59:59", 9, 2, None, 0.0),
]

EDGE_CASE_ROWS = {
    "daily_reports": DAILY_REPORTS,
    "report_files": REPORT_FILES,
    "status_pages": STATUS_PAGES,
    "country_feeds": COUNTRY_FEEDS,
    "case_feeds": CASE_FEEDS,
    "case_list": CASE_LIST,
    "test_reports": TEST_REPORTS,
    "region_geo": _with_sparse_ids(
        [
            ("Alder", 1.5, None),
            ("Alder", 2.5, 3.5),
            ("Constant", NAN, 1.0),
            (None, 1.0, 1.0),
        ]
    ),
    "school_closures": _with_sparse_ids(
        [
            ("10/03/20", "Alder", f"\tlocal{NBSP}"),
            ("10/03/20", "Alder", "Ignored"),
            ("11/03/20", "Alder", None),
            ("11/03/20", "Alder", "Ignored"),
            ("12/03/20", "Alder", "St. `Ivy`"),
            ("13/03/20", "Alder", " "),
            ("9/3/20", "Alder", "Ignored"),
            ("10/03/20", None, "Ignored"),
        ]
    ),
    "tourism_raw": _with_sparse_ids(
        [
            (f"A l d e r *{NBSP}", 1, 1, None, 4),
            ("Alder", 1, 1, 8, 8),
            ("A & B", 1, 1, 2, 2),
            ("_ *", 1, 1, 2, 2),
        ]
    ),
    "census": _with_sparse_ids(
        [
            (" Alder", 1, 1, 1, "4 km2", 900),
            ("Alder", 3, 1, 1, "20", 900),
            ("Birch", 7, 1, 1, f"{NBSP}1,1,2.0.5", 900),
            ("Birch", 21, 1, 1, "5.6", 900),
            (None, 5, 1, 1, "0.0", 900),
            ("Cedar", None, 1, 1, ".5", 900),
        ]
    ),
    "hospitals": _with_sparse_ids(
        [
            (LARGE_ID, "1", f"Alder{NBSP}", " +12.50 ", "1e3", "NaN"),
            (LARGE_ID, "2", None, "12.", "\t3", "-0"),
            (LARGE_ID, "3", "Kept out", "1", "1", "1"),
            (LARGE_ID, "4", "Kept out", "1", "1", "1"),
            (LARGE_ID + 1, "1", "Alone", "1", "1", "1"),
        ]
    ),
}
