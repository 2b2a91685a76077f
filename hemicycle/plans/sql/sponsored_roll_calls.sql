-- Every roll call with the sponsor of its amendment or, without an amendment, of its bill.
SELECT v.*, if(v.amendment_id IS NULL, b.sponsor_id, a.sponsor_id) AS sponsor_id
FROM vote_meta v
LEFT JOIN bills b ON b.bill_id = v.bill_id
LEFT JOIN amendments a ON a.amendment_id = v.amendment_id
