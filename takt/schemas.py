"""Typed schemas of the factory tables.

Integer ids are 64-bit; hours and money are 32-bit floats at rest and doubles
in arithmetic; timestamps are UTC instants.
"""

from __future__ import annotations

from pyspark.sql import types as T

ORDERS = T.StructType([
    T.StructField("OrderID", T.LongType()),
    T.StructField("OrderName", T.StringType()),
    T.StructField("Offer", T.StringType()),
    T.StructField("Client", T.StringType()),
    T.StructField("Quantity", T.IntegerType()),
    T.StructField("ManHoursOffer", T.FloatType()),
    T.StructField("ProductionLine", T.LongType()),
    T.StructField("StartDate", T.DateType()),
    T.StructField("EndDate", T.DateType()),
    T.StructField("ManHoursAfterProduction", T.FloatType()),
    T.StructField("ProjectManager", T.LongType()),
    T.StructField("Status", T.StringType()),
    T.StructField("Comment", T.StringType()),
])

ACTIVITIES = T.StructType([
    T.StructField("ActivityID", T.LongType()),
    T.StructField("WorkplaceNumber", T.LongType()),
    T.StructField("OrderName", T.StringType()),
    T.StructField("PositionName", T.StringType()),
    T.StructField("ElementNumber", T.IntegerType()),
    T.StructField("Timestamp", T.TimestampType()),
    T.StructField("EmpID", T.LongType()),
])

# Activities written by the scan jobs also carry the scan that produced them.
ACTIVITIES_LOG = T.StructType(ACTIVITIES.fields + [T.StructField("source_scan_id", T.LongType())])

SLOT_COLUMNS = [f"CurrentScanerUser{n}" for n in range(1, 6)]

WORKPLACES = T.StructType(
    [T.StructField("WorkplaceID", T.LongType()), T.StructField("LineID", T.LongType())]
    + [T.StructField(c, T.LongType()) for c in SLOT_COLUMNS])

WEEK_COLUMNS = [f"AvailableManHoursWeek{n}" for n in range(1, 53)]

LINE_CAPACITY_WIDE = T.StructType(
    [T.StructField("LineID", T.LongType())]
    + [T.StructField(c, T.FloatType()) for c in WEEK_COLUMNS])

LINE_CAPACITY = T.StructType([
    T.StructField("LineID", T.LongType()),
    T.StructField("Week", T.IntegerType()),
    T.StructField("AvailableManHours", T.FloatType()),
    T.StructField("RealManHours", T.FloatType()),
])

FINANCE = T.StructType([
    T.StructField("OrderID", T.LongType()),
    T.StructField("OrderValue", T.FloatType()),
    T.StructField("MaterialValue", T.FloatType()),
    T.StructField("ManhoursAfterProduction", T.FloatType()),
    T.StructField("Costs", T.FloatType()),
    T.StructField("Profit", T.FloatType()),
    T.StructField("Profitability", T.FloatType()),
    T.StructField("ManHourValue", T.FloatType()),
])

# The staff export: 25 text columns, in file order.
EMPLOYEE_COLUMNS = [
    "EmpID", "FirstName", "LastName", "StartDate", "ExitDate", "Title", "Supervisor",
    "ADEmail", "EmployeeStatus", "EmployeeType", "PayZone", "EmployeeClassificationType",
    "TerminationType", "TerminationDescription", "DepartmentType", "Division", "DOB",
    "State", "JobFunctionDescription", "GenderCode", "LocationCode", "RaceDesc",
    "MaritalDesc", "PerformanceScore", "CurrentEmployeeRating",
]
EMPLOYEE_DATE_COLUMNS = ["StartDate", "ExitDate", "DOB"]

EMPLOYEES_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in EMPLOYEE_COLUMNS])

SCAN_REQUESTS = T.StructType([
    T.StructField("scan_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("Z", T.StringType()),
    T.StructField("ID", T.StringType()),
])

# Primary keys declared by the order database.
PRIMARY_KEYS = {
    "production_orders": "OrderID",
    "activities": "ActivityID",
    "finance": "OrderID",
    "workplaces": "WorkplaceID",
    "line_capacity_wide": "LineID",
    "employees_raw": "EmpID",
}
