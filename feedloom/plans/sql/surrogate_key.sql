SELECT row_number() OVER (ORDER BY field_1 NULLS FIRST, raw_table NULLS FIRST,
    config_id NULLS FIRST, field_2 NULLS FIRST, field_3 NULLS FIRST, field_4 NULLS FIRST, field_5 NULLS FIRST, field_6 NULLS FIRST, field_7 NULLS FIRST, field_8 NULLS FIRST, field_9 NULLS FIRST, field_10 NULLS FIRST, field_11 NULLS FIRST, field_12 NULLS FIRST, field_13 NULLS FIRST, field_14 NULLS FIRST, field_15 NULLS FIRST, field_16 NULLS FIRST, field_17 NULLS FIRST, field_18 NULLS FIRST, field_19 NULLS FIRST, field_20 NULLS FIRST, field_21 NULLS FIRST) AS row_id,
  raw_table, config_id, field_1, field_2, field_3, field_4, field_5, field_6, field_7, field_8, field_9, field_10, field_11, field_12, field_13, field_14, field_15, field_16, field_17, field_18, field_19, field_20, field_21
FROM raw_phones
