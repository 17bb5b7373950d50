WITH members AS (
    SELECT match_id, frame_index, ingested_at, unnest(names) AS name,
           generate_subscripts(names, 1) AS member_no,
           unnest(frame -> '$.participantFrames.*') AS state
    FROM (SELECT *, json_keys(frame, '$.participantFrames') AS names FROM frame_elements)
), texts AS (
    SELECT match_id, frame_index,
           try_cast(regexp_extract(name, '^-?\d+$') AS BIGINT) AS participant_id,
           state -> '$.currentGold' AS current_gold,
           state -> '$.goldPerSecond' AS gold_per_second,
           state -> '$.jungleMinionsKilled' AS jungle_minions_killed,
           state -> '$.level' AS level,
           state -> '$.minionsKilled' AS minions_killed,
           state -> '$.position.x' AS position_x,
           state -> '$.position.y' AS position_y,
           state -> '$.timeEnemySpentControlled' AS time_enemy_spent_controlled,
           state -> '$.totalGold' AS total_gold,
           state -> '$.xp' AS xp,
           state -> '$.championStats.abilityHaste' AS champion_stats_ability_haste,
           state -> '$.championStats.abilityPower' AS champion_stats_ability_power,
           state -> '$.championStats.armor' AS champion_stats_armor,
           state -> '$.championStats.armorPen' AS champion_stats_armor_pen,
           state -> '$.championStats.armorPenPercent' AS champion_stats_armor_pen_percent,
           state -> '$.championStats.attackDamage' AS champion_stats_attack_damage,
           state -> '$.championStats.attackSpeed' AS champion_stats_attack_speed,
           state -> '$.championStats.bonusArmorPenPercent'
               AS champion_stats_bonus_armor_pen_percent,
           state -> '$.championStats.bonusMagicPenPercent'
               AS champion_stats_bonus_magic_pen_percent,
           state -> '$.championStats.ccReduction' AS champion_stats_cc_reduction,
           state -> '$.championStats.cooldownReduction' AS champion_stats_cooldown_reduction,
           state -> '$.championStats.health' AS champion_stats_health,
           state -> '$.championStats.healthMax' AS champion_stats_health_max,
           state -> '$.championStats.healthRegen' AS champion_stats_health_regen,
           state -> '$.championStats.lifesteal' AS champion_stats_lifesteal,
           state -> '$.championStats.magicPen' AS champion_stats_magic_pen,
           state -> '$.championStats.magicPenPercent' AS champion_stats_magic_pen_percent,
           state -> '$.championStats.magicResist' AS champion_stats_magic_resist,
           state -> '$.championStats.movementSpeed' AS champion_stats_movement_speed,
           state -> '$.championStats.omnivamp' AS champion_stats_omnivamp,
           state -> '$.championStats.physicalVamp' AS champion_stats_physical_vamp,
           state -> '$.championStats.power' AS champion_stats_power,
           state -> '$.championStats.powerMax' AS champion_stats_power_max,
           state -> '$.championStats.powerRegen' AS champion_stats_power_regen,
           state -> '$.championStats.spellVamp' AS champion_stats_spell_vamp,
           state -> '$.damageStats.magicDamageDone' AS damage_stats_magic_damage_done,
           state -> '$.damageStats.magicDamageDoneToChampions'
               AS damage_stats_magic_damage_done_to_champions,
           state -> '$.damageStats.magicDamageTaken' AS damage_stats_magic_damage_taken,
           state -> '$.damageStats.physicalDamageDone' AS damage_stats_physical_damage_done,
           state -> '$.damageStats.physicalDamageDoneToChampions'
               AS damage_stats_physical_damage_done_to_champions,
           state -> '$.damageStats.physicalDamageTaken' AS damage_stats_physical_damage_taken,
           state -> '$.damageStats.totalDamageDone' AS damage_stats_total_damage_done,
           state -> '$.damageStats.totalDamageDoneToChampions'
               AS damage_stats_total_damage_done_to_champions,
           state -> '$.damageStats.totalDamageTaken' AS damage_stats_total_damage_taken,
           state -> '$.damageStats.trueDamageDone' AS damage_stats_true_damage_done,
           state -> '$.damageStats.trueDamageDoneToChampions'
               AS damage_stats_true_damage_done_to_champions,
           state -> '$.damageStats.trueDamageTaken' AS damage_stats_true_damage_taken
    FROM members
    WHERE participant_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY match_id, frame_index, participant_id ORDER BY ingested_at, member_no) = 1
)
SELECT match_id, try_cast(regexp_extract(COLUMNS(* EXCLUDE match_id)::VARCHAR, '^-?\d+$') AS BIGINT)
FROM texts
