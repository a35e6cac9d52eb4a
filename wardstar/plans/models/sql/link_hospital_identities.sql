-- uses: hospitals_without_markers
WITH RECURSIVE contacts AS (
    SELECT provider_id, [phone_number] AS contact
    FROM hospitals_without_markers WHERE phone_number IS NOT NULL
    UNION
    SELECT provider_id, [address, zip_code]
    FROM hospitals_without_markers WHERE address IS NOT NULL AND zip_code IS NOT NULL
), reach(provider_id, member) AS (
    SELECT provider_id, provider_id FROM hospitals_without_markers WHERE provider_id IS NOT NULL
    UNION
    SELECT reach.provider_id, other.provider_id
    FROM reach
    JOIN contacts AS own ON own.provider_id = member
    JOIN contacts AS other USING (contact)
)
SELECT provider_id, min(member) AS group_id, count(member) AS group_size FROM reach GROUP BY ALL
