SELECT *, coalesce(list_position(['Current', '1-30', '31-60', '61-90', '90+'], aging_bucket), 0)
              AS bucket_rank,
       coalesce(list_position(['Low', 'Medium', 'High', 'Critical'], collection_priority), 0)
           AS priority_rank
FROM accounts_receivable
