SELECT review_score, count(*) AS review_count FROM raw_reviews WHERE review_score IS NOT NULL GROUP BY review_score
