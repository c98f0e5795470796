SELECT * FROM $all_school_links QUALIFY rating = max(rating) OVER (PARTITION BY property)
