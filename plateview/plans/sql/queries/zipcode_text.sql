SELECT _id, CASE WHEN CASE WHEN isnan(zipcode) THEN NULL ELSE zipcode END IS NULL THEN NULL WHEN CASE WHEN isnan(zipcode) THEN NULL ELSE zipcode END = floor(CASE WHEN isnan(zipcode) THEN NULL ELSE zipcode END) THEN CAST(CAST(CASE WHEN isnan(zipcode) THEN NULL ELSE zipcode END AS BIGINT) AS VARCHAR) ELSE CAST(CASE WHEN isnan(zipcode) THEN NULL ELSE zipcode END AS VARCHAR) END AS zipcode_text, CASE WHEN CASE WHEN isnan(phone) THEN NULL ELSE phone END IS NULL THEN NULL WHEN CASE WHEN isnan(phone) THEN NULL ELSE phone END = floor(CASE WHEN isnan(phone) THEN NULL ELSE phone END) THEN CAST(CAST(CASE WHEN isnan(phone) THEN NULL ELSE phone END AS BIGINT) AS VARCHAR) ELSE CAST(CASE WHEN isnan(phone) THEN NULL ELSE phone END AS VARCHAR) END AS phone_text,
    CAST(trunc(CASE WHEN isnan(score) THEN NULL ELSE score END) AS INTEGER) AS score_int
FROM stored_documents
