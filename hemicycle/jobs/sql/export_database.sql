WITH sponsors AS (SELECT bioguide_id FROM legislators), sent_bills AS (
    SELECT bill_id FROM bills WHERE sponsor_id IS NULL OR sponsor_id IN (FROM sponsors)
), sent_amendments AS (
    SELECT amendment_id FROM amendments
    WHERE (sponsor_id IS NULL OR sponsor_id IN (FROM sponsors))
        AND (bill_id IS NULL OR bill_id IN (FROM sent_bills))
), sent_roll_calls AS (
    SELECT vote_id FROM vote_meta
    WHERE amendment_id IS NULL OR amendment_id IN (FROM sent_amendments)
), sent_ballots AS (
    SELECT vote_id FROM ballots
    WHERE vote_id IN (FROM sent_roll_calls) AND legislator_id IN (SELECT id FROM legislators)
), counts(table_name, total, delivered) AS (
    SELECT 'legislators', count(*), count(*) FROM legislators
    UNION ALL SELECT 'bills', count(*), (SELECT count(*) FROM sent_bills) FROM bills
    UNION ALL SELECT 'amendments', count(*), (SELECT count(*) FROM sent_amendments) FROM amendments
    UNION ALL SELECT 'vote_meta', count(*), (SELECT count(*) FROM sent_roll_calls) FROM vote_meta
    UNION ALL SELECT 'ballots', count(*), (SELECT count(*) FROM sent_ballots) FROM ballots
    UNION ALL SELECT 'chamber_sessions', count(*), count(*) FROM chamber_sessions
    UNION ALL SELECT 'site_meta', count(*), count(*) FROM site_meta
)
SELECT table_name, delivered, total - delivered AS withheld FROM counts
