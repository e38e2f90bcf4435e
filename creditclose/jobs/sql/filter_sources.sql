SELECT * FROM loans WHERE upper(rtrim(source_code, ' ')) IN ('AFS', 'ML', 'IL')
