"""Column names and types for the loan table and the raw loan tape."""

# Loan table name used in paths, SQL and external databases.
LOAN_TABLE = "loans_master"

# Column types of a cleaned loan record, in table order.
LOAN_TYPES = {
    "id": "bigint",
    "member_id": "bigint",
    "loan_amnt": "double",
    "funded_amnt": "double",
    "funded_amnt_inv": "double",
    "term": "string",
    "int_rate": "double",
    "installment": "double",
    "grade": "string",
    "sub_grade": "string",
    "emp_title": "string",
    "emp_length": "double",
    "home_ownership": "string",
    "annual_inc": "double",
    "verification_status": "string",
    "issue_d": "date",
    "loan_status": "string",
    "purpose": "string",
    "dti": "double",
    "delinq_2yrs": "double",
    "earliest_cr_line": "date",
    "fico_range_low": "double",
    "fico_range_high": "double",
    "inq_last_6mths": "double",
    "open_acc": "double",
    "pub_rec": "double",
    "revol_bal": "double",
    "revol_util": "double",
    "total_acc": "double",
    "total_pymnt": "double",
    "total_rec_prncp": "double",
    "total_rec_int": "double",
    "last_pymnt_d": "string",
    "last_pymnt_amnt": "double",
    "credit_history_months": "double",
    "addr_state": "string",
    "zip_code": "string",
}

# Census columns (all doubles) that the load joins to each loan by borrower ZIP prefix.
CENSUS_MEASURES = (
    "median_income_2024",
    "housing_cost_2024",
    "income_growth_22_23",
    "income_growth_23_24",
)
CENSUS_YEARS = (2022, 2023, 2024)

LOAN_COLUMNS = (*LOAN_TYPES, *CENSUS_MEASURES)
LOAN_SCHEMA = ", ".join(
    f"{name} {LOAN_TYPES.get(name, 'double')}" for name in LOAN_COLUMNS
)

# The tape provides every loan column as a string, except the one derived during the load.
TAPE_FIELDS = tuple(name for name in LOAN_TYPES if name != "credit_history_months")
TAPE_SCHEMA = "row_no bigint, file_id bigint, received_at timestamp, " + ", ".join(
    f"{name} string" for name in TAPE_FIELDS
)

# Placeholder for missing string values.
UNKNOWN = "Unknown"
