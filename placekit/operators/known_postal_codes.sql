-- Addresses with a known (non-NULL) postal code.
SELECT address_code, post_index FROM address WHERE post_index IS NOT NULL
