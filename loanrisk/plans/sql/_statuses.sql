-- The statuses that have a meaning, and where a loan in each stands.
SELECT * FROM (VALUES
    ('Fully Paid', 'paid'),
    ('Does not meet the credit policy. Status:Fully Paid', 'paid'),
    ('Current', 'current'),
    ('In Grace Period', 'current'),
    ('Late (16-30 days)', 'delinquent'),
    ('Late (31-120 days)', 'delinquent'),
    ('Charged Off', 'defaulted'),
    ('Default', 'defaulted'),
    ('Does not meet the credit policy. Status:Charged Off', 'defaulted')
) AS statuses (loan_status, standing)
