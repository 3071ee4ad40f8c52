"""Business rules of the travel-allowance report, gathered in one place.

The numbers and labels below are the ones the allowance rules are written in; every
operator reads them from a :class:`Policy` instead of hard-coding them, so a test can
see which rule a result depends on.
"""

from __future__ import annotations

from dataclasses import dataclass

# Output labels of the report, exactly as printed (the letter variants matter: the vehicle
# labels end in Arabic yeh U+064A, the province labels use Persian yeh U+06CC).
# Leg label pieces: "from : ", ", to : ", ", distance: ", joined legs, missing name.
LABEL_FROM = "از : "
LABEL_TO = ", به : "
LABEL_DISTANCE = ", مسافت: "
LABEL_SEPARATOR = " --- "
LABEL_MISSING = "N/A"
# Default province label of a derived row: Razavi Khorasan.
DEFAULT_PROVINCE = "خراسان رضوی"
# Vehicle labels of hand-entered missions: personal, company.
VEHICLE_PERSONAL = "شخصي"
VEHICLE_COMPANY = "شرکتي"
# Region labels of hand-entered missions by code: 3 outside Greater Khorasan,
# 4 South and North Khorasan, any other code inside the province.
REGION_OUTSIDE = "خارج استان خراسان بزرگ"
REGION_SOUTH_NORTH = "خراسان جنوبی و شمالی"
REGION_INSIDE = "داخل استان"


@dataclass(frozen=True)
class Policy:
    """Thresholds and switches of the allowance rules.

    ``corrected=False`` reproduces the report exactly as it has always been computed,
    including its known defects (swapped post names, overlap removal by date alone,
    no upper period bound, duplicate arrivals counted, dimension fan-out).
    ``corrected=True`` applies the fixes.

    The three distances may also be columns, for rows that carry their own limits.
    """

    corrected: bool = False
    min_distance: int = 50  # a leg qualifies from this distance (km)
    bonus_distance: int = 140  # a day earns half bonuses from this distance
    full_return_distance: int = 300  # a return bonus is a full day from this distance
    early_start_hhmm: int = 800  # a departure bonus needs a start at or before 08:00
    work_credit: str = "1.0"
    half_credit: str = "0.5"
    full_credit: str = "1.0"
    credit_cap: str = "1.0"
    watched_provinces: tuple[int, ...] = (4, 5)
    default_company: int = 8
    default_province: str = DEFAULT_PROVINCE
    with_itinerary: bool = True  # False leaves the itinerary text NULL, for summaries


DEFAULT = Policy()
CORRECTED = Policy(corrected=True)
DEFAULT_COUNTS = Policy(with_itinerary=False)
CORRECTED_COUNTS = Policy(corrected=True, with_itinerary=False)


@dataclass(frozen=True)
class Period:
    """A report period of Jalali ``yyyy/MM/dd`` dates, both ends inclusive.

    ``start`` and ``end`` may be ``None``: the period then covers every valid date on that
    side, so no day is an edge day.
    """

    start: str | None = None
    end: str | None = None

    @property
    def bounded(self) -> bool:
        return self.start is not None and self.end is not None


EVERY_DAY = Period()
