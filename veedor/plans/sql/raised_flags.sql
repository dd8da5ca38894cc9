-- Each buyer-year with the names of its flags that are true.
SELECT *, list_filter([
    if(rf01_flag, 'rf01_flag', NULL), if(rf02_flag, 'rf02_flag', NULL),
    if(rf06_flag, 'rf06_flag', NULL), if(rf08_flag, 'rf08_flag', NULL),
    if(rf08_flag_preelectoral, 'rf08_flag_preelectoral', NULL),
    if(rf19_no_evaluable, 'rf19_no_evaluable', NULL)
], lambda flag: flag IS NOT NULL) AS raised
FROM buyer_year_metrics
