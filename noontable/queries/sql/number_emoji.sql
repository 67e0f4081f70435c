-- The keycap reactions and their ballot numbers.
SELECT unnest(['one', 'two', 'three', 'four', 'five', 'six', 'seven', 'eight', 'nine']) AS emoji_name,
       unnest(range(1, 10)) AS menu_index
