-- uses: lookup_roles
SELECT * REPLACE (
    if(global_dimension_1_code IN
           (SELECT code FROM dimension_codes WHERE dimension_code = 'ENTITY'),
       global_dimension_1_code, 'Not Available') AS global_dimension_1_code,
    if(global_dimension_2_code IN
           (SELECT code FROM dimension_codes WHERE dimension_code = 'DIVISION'),
       global_dimension_2_code, 'Not Available') AS global_dimension_2_code
)
FROM lookup_roles
