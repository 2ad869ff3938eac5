-- The company booking ladder: percent of the target, bonus, and label in reports.
SELECT percent_from, pay::DOUBLE AS pay, wording
FROM (VALUES
    (50, 250, 'Level 1: $250 (50-75%)'),
    (75, 375, 'Level 2: $375 (75-100%)'),
    (100, 500, 'Level 3: $500 (100-125%)'),
    (125, 625, 'Level 4: $625 (125-150%)'),
    (150, 750, 'Level 5: $750 (150%+)')
) AS tiers(percent_from, pay, wording)
