-- Distinct valid edits (op upper-cased in I, U, D), a building block of other checks.
SELECT DISTINCT change_id, address_code, upper(op) AS op, street_code, house, house_postfix,
       post_index, changed_at
FROM address_changes WHERE upper(op) IN ('I', 'U', 'D')
