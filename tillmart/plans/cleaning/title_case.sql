-- An expression: "label" in title case.
array_to_string(list_transform(string_split(lower(trim(label, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ')
