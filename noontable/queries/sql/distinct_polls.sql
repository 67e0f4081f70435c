-- Each poll once, with its JSON columns as lists, which are null unless the text is a valid array.
SELECT *,
       if(json_type(TRY_CAST(menus AS JSON)) = 'ARRAY', json_extract(TRY_CAST(menus AS JSON), '$[*]'), NULL)
           AS menu_list,
       if(json_type(TRY_CAST(responses AS JSON)) = 'ARRAY', json_extract(TRY_CAST(responses AS JSON), '$[*]'), NULL)
           AS response_list,
       if(json_type(TRY_CAST(tally AS JSON)) = 'ARRAY', json_extract(TRY_CAST(tally AS JSON), '$[*]'), NULL)
           AS tally_list
FROM (SELECT DISTINCT * FROM polls)
