-- Competitive awarded raw tenders from 2022 on.
FROM awarded_competitions WHERE anio >= 2022
