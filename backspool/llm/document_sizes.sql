-- The documents and sizes that jobs.shard_documents lists.
SELECT doc_id, strlen(coalesce(text, '')) + 8 AS size FROM documents
