-- The staff table read back from CSV with a header; empty text reads back as NULL.
SELECT CAST(EmpID AS VARCHAR) AS EmpID, nullif(FirstName, '') AS FirstName, nullif(LastName, '') AS LastName,
       nullif(StartDate, '') AS StartDate, nullif(ExitDate, '') AS ExitDate, nullif(Title, '') AS Title,
       nullif(DOB, '') AS DOB, nullif(TerminationDescription, '') AS TerminationDescription
FROM employees_raw
