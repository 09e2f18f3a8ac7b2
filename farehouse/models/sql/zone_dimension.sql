-- The zones with their airport flag.
SELECT * RENAME (locationid AS location_id),
    (zone IN ('Halvern Airport', 'Tessmoor Airport', 'Felixby Airport')) IS TRUE AS is_airport
FROM zone_lookup
