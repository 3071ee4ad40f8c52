"""roadledger: business-travel allowance ledger and report on Spark.

Work forms (trip legs between posts), route distances and arrival records become credited
travel days on the Jalali calendar: work days, return and departure bonuses, merged bonuses,
banded by distance and priced by each employee's daily rates, then joined with hand-entered
missions in one report. Every job is a lazy DataFrame plan built from native Spark
expressions.
"""
