-- Every distinct edit once.
SELECT DISTINCT * FROM address_changes
