-- The five periods and their lengths in days.
SELECT *
FROM (VALUES ('SinceRecordsBegan', NULL), ('TwelveWeeks', 84), ('FourWeeks', 28), ('TwoWeeks', 14), ('OneWeek', 7))
    AS periods(lookback, span)
