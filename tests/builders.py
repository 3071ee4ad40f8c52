"""Small input tables built row by row for rule tests."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from roadledger.sources.tables import SCHEMAS

RECORDED = datetime.datetime(2024, 1, 1, 12, 0, 0)


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = SCHEMAS[table]
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


class Case:
    """One scenario: legs on days of month 1402/10, arrivals, and one employee record each.

    A leg is ``(day, distance, start)``; each leg gets its own destination post with a route
    of that distance from post 1, unless ``reverse_only`` stores the route the other way.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.forms: list[dict] = []
        self.routes: list[dict] = []
        self.posts = {1: "HQ"}
        self.arrivals: list[dict] = []
        self.next_form = 1

    def leg(self, day: int, distance: int, start: str | None, employee: int = 7,
            cost_code: int = 1, end: str = "17:00", reverse_only: bool = False,
            from_post: int | None = None, to_post: int | None = None) -> "Case":
        n = self.next_form
        self.next_form += 1
        src = from_post if from_post is not None else 1
        dst = to_post if to_post is not None else 100 + n
        self.posts.setdefault(src, f"P{src}")
        self.posts.setdefault(dst, f"P{dst}")
        route = {"from_post": dst, "to_post": src} if reverse_only else {"from_post": src, "to_post": dst}
        route["distance"] = distance
        self.routes.append(route)
        self.forms.append({
            "form_id": n, "employee_id": employee, "form_date": f"1402/10/{day:02d}",
            "begin_time": start, "end_time": end, "cost_code": cost_code,
            "from_post": src, "to_post": dst, "recorded_at": RECORDED,
        })
        return self

    def arrive(self, day: int, employee: int = 7) -> "Case":
        self.arrivals.append({
            "arrival_id": len(self.arrivals) + 1, "employee_id": employee,
            "arrived_date": f"1402/10/{day:02d}", "recorded_at": RECORDED,
        })
        return self

    def tables(self) -> dict[str, DataFrame]:
        s = self.spark
        return {
            "work_forms": frame(s, "work_forms", self.forms),
            "routes": frame(s, "routes", self.routes),
            "posts": frame(s, "posts", [{"post_id": k, "name": v} for k, v in self.posts.items()]),
            "arrivals": frame(s, "arrivals", self.arrivals),
        }
