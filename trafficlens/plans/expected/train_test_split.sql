SELECT request_id,
       CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(request_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 < 8000
            THEN 'train' ELSE 'test' END AS split
FROM web_log
