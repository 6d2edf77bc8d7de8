"""A small made-up feature panel with NULL, NaN, ties and a class that appears or vanishes."""

import datetime as dt

NAN = float("nan")
JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)

ROWS = [
    (1, JAN, 5.0, "A", 9),
    (2, JAN, 5.0, "A", 9),
    (3, JAN, 10.0, "A", 9),
    (4, JAN, 15.0, "A", 9),
    (5, JAN, 15.0, "A", 9),
    (6, JAN, 15.0, "B", 10),
    (7, JAN, 20.0, "B", 10),
    (8, JAN, 25.0, "B", 10),
    (9, JAN, 25.0, "B", 10),
    (10, JAN, None, "C", 10),
    (11, FEB, 5.0, "A", None),
    (12, FEB, 10.0, "A", None),
    (13, FEB, 15.0, "A", None),
    (14, FEB, 20.0, "B", None),
    (15, FEB, 20.0, "B", None),
    (16, FEB, 25.0, "B", None),
    (17, FEB, 25.0, "B", None),
    (18, FEB, 30.0, "D", None),
    (19, FEB, None, "D", None),
    (20, FEB, NAN, None, None),
]

SCHEMA = "id long, ref_date date, score double, segment string, cindcd_flag int"
