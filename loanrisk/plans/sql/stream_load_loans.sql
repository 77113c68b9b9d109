SELECT * FROM ${load_loans_master}
