-- The codes that the source systems use, and the labels that the warehouse shows for them.
SELECT * FROM (VALUES
    ('marital', 'S', 'Single'), ('marital', 'M', 'Married'),
    ('crm_gender', 'F', 'Female'), ('crm_gender', 'M', 'Male'),
    ('erp_gender', 'F', 'Female'), ('erp_gender', 'FEMALE', 'Female'),
    ('erp_gender', 'M', 'Male'), ('erp_gender', 'MALE', 'Male'),
    ('line', 'M', 'Mountain'), ('line', 'R', 'Road'),
    ('line', 'S', 'Other Sales'), ('line', 'T', 'Touring'),
    ('country', 'DE', 'Germany'),
    ('country', 'US', 'United States'), ('country', 'USA', 'United States')
) AS codes (vocabulary, code, label)
